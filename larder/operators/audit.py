"""A caller-defined contract over a typed table: the stored-ledger audit.

It shows how to extend validation without Python UDFs: fields with rules
written as column predicates and cross-field checks over typed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.contracts import (
    MOVEMENT_TYPES,
    SKU_PATTERN,
    Check,
    Contract,
    Field,
    Rule,
    length,
    member,
    pattern,
)
from larder.operators.validate import validate

LEDGER_AUDIT = Contract(
    "ledger audit",
    (
        Field("movement_id", (Rule("longer than 36 characters", lambda c: F.char_length(c) <= 36),)),
        Field("sku", (pattern(SKU_PATTERN, "not SKU- and five digits"),)),
        Field("movement_type", (member(MOVEMENT_TYPES),)),
        Field("quantity", (Rule("must not be 0", lambda c: c != 0),), dtype="int"),
        Field("reason", (length(1, 500),), required=False),
        Field("occurred_at", dtype="timestamp_ntz"),
        Field("inserted_at", required=False, dtype="timestamp_ntz"),
    ),
    (
        Check("quantity", "OUT requires quantity < 0", lambda v: ~((v["movement_type"] == "OUT") & (v["quantity"] > 0))),
        Check(
            "inserted_at",
            "recorded before it occurred",
            lambda v: F.coalesce(v["inserted_at"] >= v["occurred_at"], F.lit(True)),
        ),
    ),
)


def ledger_audit(movements: DataFrame) -> DataFrame:
    """Ledger rows with is_valid and the reasons they break the audit contract."""
    return validate(movements, LEDGER_AUDIT)
