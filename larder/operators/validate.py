"""Validate feeds against contracts as whole-table projections.

Each row gets an array of (field, message) failures built from column
predicates; ``is_valid`` is an empty array and ``rejection_reason`` joins the
failures as ``field: message`` in field order. Splitting valid from rejected
rows is then a filter, so validation adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.contracts import (
    CATALOGUE_CONTRACTS,
    CATALOGUE_STORE_LIMITS,
    CATALOGUE_V1,
    CATALOGUE_V2,
    MOVEMENT_STORE_LIMITS,
    MOVEMENT_V1,
    Contract,
    Field,
    VersionedContract,
)
from larder.schemas import CATALOGUE_FEED_COLUMNS, MOVEMENT_FEED_COLUMNS

# Building an expression costs thousands of JVM calls; a backfill or stream reuses
# it for every file. Each entry holds the session and contract its key names, so
# their ids can't pass to other objects while the entry lives.
_EXPRESSIONS: dict[tuple, tuple[object, object, Column]] = {}
_KEPT_EXPRESSIONS = 64


def _cached(kind: str, df: DataFrame, contract, limits, build) -> Column:
    names = {f.name for f in _fields_of(contract)} | set(limits or {})
    session = df.sparkSession._jsparkSession
    key = (
        kind,
        id(session),
        id(contract),
        tuple(sorted((limits or {}).items())),
        tuple(sorted(n for n in names if n in df.columns)),
    )
    if key not in _EXPRESSIONS:
        while len(_EXPRESSIONS) >= _KEPT_EXPRESSIONS:
            del _EXPRESSIONS[next(iter(_EXPRESSIONS))]
        _EXPRESSIONS[key] = (session, contract, build())
    return _EXPRESSIONS[key][2]


def _fields_of(contract):
    if isinstance(contract, VersionedContract):
        return [f for c in contract.versions.values() for f in c.fields] + [Field(contract.version_field)]
    return list(contract.fields)


def _value(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def _field_ok(f, value: Column) -> Column:
    checks = [r.ok(value) for r in f.rules]
    passed = checks[0] if checks else F.lit(True)
    for c in checks[1:]:
        passed = passed & c
    return F.when(value.isNull(), F.lit(not f.required)).otherwise(passed)


def _all(columns: list[Column]) -> Column:
    out = F.lit(True)
    for c in columns:
        out = out & c
    return out


def contract_ok(df: DataFrame, contract: Contract) -> Column:
    """True when the row passes every field rule and then every cross-field check.

    A plain conjunction, so filtering valid rows never builds reason text.
    """
    fields_ok = _all([_field_ok(f, _value(df, f.name)) for f in contract.fields])
    if not contract.checks:
        return fields_ok
    typed = {f.name: f.typed(_value(df, f.name)) for f in contract.fields}
    return fields_ok & _all([F.coalesce(c.ok(typed), F.lit(False)) for c in contract.checks])


def versioned_ok(df: DataFrame, contracts: VersionedContract) -> Column:
    version = _value(df, contracts.version_field)
    out = None
    for text, contract in sorted(contracts.versions.items()):
        branch = contract_ok(df, contract)
        out = F.when(version == text, branch) if out is None else out.when(version == text, branch)
    return out.otherwise(F.lit(False))


def limits_ok(df: DataFrame, limits: Mapping[str, int]) -> Column:
    return _all([F.coalesce(F.char_length(_value(df, name)) <= n, F.lit(True)) for name, n in limits.items()])


def passes(
    df: DataFrame,
    contract: Contract | VersionedContract,
    limits: Mapping[str, int] | None = None,
) -> Column:
    """The row's verdict as one boolean expression."""

    def build() -> Column:
        ok = versioned_ok(df, contract) if isinstance(contract, VersionedContract) else contract_ok(df, contract)
        return ok & limits_ok(df, limits) if limits else ok

    return _cached("ok", df, contract, limits, build)


# Failure messages ------------------------------------------------------------
#
# Each check yields a (field, message) pair whose message is null when the
# check passes. Reasons join the non-null messages with ``concat_ws`` and the
# failing field list is a plain array, so every expression stays inside
# whole-stage code generation (no lambda array functions).


Messages = list[tuple[str, Column]]


def contract_messages(df: DataFrame, contract: Contract) -> Messages:
    """Every field's failure message, then the cross-field checks (only once all fields pass)."""
    out: Messages = []
    for f in contract.fields:
        value = _value(df, f.name)
        rule_message = F.coalesce(
            *[F.when(~r.ok(value), F.lit(r.message)) for r in f.rules], F.lit(None).cast("string")
        )
        missing = F.lit("required") if f.required else F.lit(None).cast("string")
        out.append((f.name, F.when(value.isNull(), missing).otherwise(rule_message)))
    if contract.checks:
        fields_ok = _all([_field_ok(f, _value(df, f.name)) for f in contract.fields])
        typed = {f.name: f.typed(_value(df, f.name)) for f in contract.fields}
        for c in contract.checks:
            failed = fields_ok & ~F.coalesce(c.ok(typed), F.lit(False))
            out.append((c.field, F.when(failed, F.lit(c.message))))
    return out


def limit_messages(df: DataFrame, limits: Mapping[str, int] | None) -> Messages:
    return [
        (name, F.when(F.char_length(_value(df, name)) > n, F.lit(f"longer than {n} characters")))
        for name, n in (limits or {}).items()
    ]


def _joined(messages: Messages) -> Column:
    text = F.concat_ws("; ", *[F.concat(F.lit(f"{name}: "), m) for name, m in messages])
    return F.when(text != "", text)


def _names(messages: Messages) -> Column:
    """Failing field names in field order, one per field; passing fields are null."""
    by_field: dict[str, list[Column]] = {}
    for name, m in messages:
        by_field.setdefault(name, []).append(m)
    return F.array(*[F.when(F.coalesce(*ms).isNotNull(), F.lit(name)) for name, ms in by_field.items()])


def _by_version(df: DataFrame, contracts: VersionedContract, limits, render) -> Column:
    version = _value(df, contracts.version_field)
    extra = limit_messages(df, limits)
    out = None
    for text, contract in sorted(contracts.versions.items()):
        branch = render(contract_messages(df, contract) + extra)
        out = F.when(version == text, branch) if out is None else out.when(version == text, branch)
    return out.otherwise(render([(contracts.version_field, F.lit("unknown version"))] + extra))


def _render(df: DataFrame, contract, limits, render) -> Column:
    if isinstance(contract, VersionedContract):
        return _by_version(df, contract, limits, render)
    return render(contract_messages(df, contract) + limit_messages(df, limits))


def reason(df: DataFrame, contract: Contract | VersionedContract, limits: Mapping[str, int] | None = None) -> Column:
    """``field: message`` for every failing field, joined with '; '; null when none fail."""
    return _cached("reason", df, contract, limits, lambda: _render(df, contract, limits, _joined))


def failing_fields(df: DataFrame, contract: Contract | VersionedContract, limits: Mapping[str, int] | None = None) -> Column:
    """Array of failing field names (nulls for passing fields)."""
    return _cached("fields", df, contract, limits, lambda: _render(df, contract, limits, _names))


def validate(
    df: DataFrame,
    contract: Contract | VersionedContract,
    limits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Every input row and column, plus ``is_valid`` and ``rejection_reason``.

    ``is_valid`` is its own boolean expression and the reason is built only for
    rows that fail, so a caller that keeps just the valid rows lets Catalyst
    prune the reason computation away.
    """
    ok = passes(df, contract, limits)
    return df.withColumns({"is_valid": ok, "rejection_reason": F.when(~ok, reason(df, contract, limits))})


def split(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the verdict columns, rejected rows with their reason)."""
    valid = validated.filter("is_valid").drop("is_valid", "rejection_reason")
    rejected = validated.filter(~F.col("is_valid")).drop("is_valid")
    return valid, rejected


# Built-in feeds ------------------------------------------------------------


def validate_catalogue_v1(feed: DataFrame) -> DataFrame:
    return validate(feed.select(*CATALOGUE_FEED_COLUMNS), CATALOGUE_V1)


def validate_catalogue_v2(feed: DataFrame) -> DataFrame:
    return validate(feed.select(*CATALOGUE_FEED_COLUMNS), CATALOGUE_V2)


def validate_catalogue_by_version(feed: DataFrame) -> DataFrame:
    return validate(feed.select(*CATALOGUE_FEED_COLUMNS), CATALOGUE_CONTRACTS)


def validate_movements(feed: DataFrame) -> DataFrame:
    return validate(feed.select(*MOVEMENT_FEED_COLUMNS), MOVEMENT_V1)


def catalogue_ingest_checks(feed: DataFrame) -> DataFrame:
    """Contract by version plus the stored catalogue's supplier_id limit."""
    return validate(feed, CATALOGUE_CONTRACTS, CATALOGUE_STORE_LIMITS)


def movement_ingest_checks(feed: DataFrame) -> DataFrame:
    """Movement contract plus the ledger's movement_id limit."""
    return validate(feed, MOVEMENT_V1, MOVEMENT_STORE_LIMITS)


def align_to_storage(valid: DataFrame, contracts: VersionedContract = CATALOGUE_CONTRACTS) -> DataFrame:
    """Type valid rows of any version onto the stored columns.

    A field outside the row's own version is null, so a version 1.0 row carries
    no supplier_id whatever the file held. Columns other than contract fields
    (such as feed_file and landed_at) pass through unchanged.
    """
    version = F.col(contracts.version_field)
    storage = contracts.storage_fields()
    passthrough = [c for c in valid.columns if c != contracts.version_field and c not in {f.name for f in storage}]
    typed = []
    for f in storage:
        expr = None
        for text, contract in sorted(contracts.versions.items()):
            own = contract.get(f.name)
            value = own.typed(_value(valid, f.name)) if own else F.lit(None).cast(f.dtype)
            expr = F.when(version == text, value) if expr is None else expr.when(version == text, value)
        typed.append(expr.cast(f.dtype).alias(f.name))
    return valid.select(*[F.col(c) for c in passthrough], *typed)


def align_catalogue_to_storage(feed: DataFrame) -> DataFrame:
    """Valid catalogue feed rows typed with the stored catalogue's columns."""
    valid, _ = split(validate_catalogue_by_version(feed))
    return align_to_storage(valid)


def type_fields(df: DataFrame, contract: Contract) -> DataFrame:
    """Replace each contract field by its typed value, keeping other columns."""
    return df.withColumns({f.name: f.typed(F.col(f.name)) for f in contract.fields if f.name in df.columns})


def typed_movements(valid: DataFrame) -> DataFrame:
    """Valid movement feed rows with quantity and occurred_at typed."""
    return type_fields(valid, MOVEMENT_V1)


def feed_to_typed_history(feed: DataFrame) -> DataFrame:
    """Type the raw movement feed without validating it; bad values become null."""
    return typed_movements(feed.select(*MOVEMENT_FEED_COLUMNS))


def movement_rule_violations(feed: DataFrame) -> DataFrame:
    """Rows whose fields are all well formed but whose quantity breaks a business rule."""
    rows = feed.select(*MOVEMENT_FEED_COLUMNS)
    plain = Contract("movement fields", MOVEMENT_V1.fields)
    quantity = MOVEMENT_V1.get("quantity").typed(F.col("quantity"))
    flagged = rows.withColumns(
        {
            "zero_quantity": quantity == 0,
            "out_not_negative": (F.col("movement_type") == "OUT") & (quantity > 0),
        }
    )
    return flagged.filter(contract_ok(rows, plain) & (F.col("zero_quantity") | F.col("out_not_negative")))


def failed_fields(df: DataFrame, contract: Contract | VersionedContract) -> DataFrame:
    """Input rows plus ``failed_fields``: failing field names (null entries for passing fields)."""
    return df.withColumn("failed_fields", failing_fields(df, contract))


def feed_rejection_summary(catalogue_feed: DataFrame, movement_feed: DataFrame) -> DataFrame:
    """Per feed file and field, how many rows fail that field's rule."""

    def one(feed: DataFrame, name: str, contract: Contract | VersionedContract) -> DataFrame:
        fields = list(dict.fromkeys(f.name for f in _fields_of(contract)))
        failures = [F.count_if(F.array_contains("failed_fields", f)).alias(f"failed_{f}") for f in fields]
        per_file = failed_fields(feed, contract).groupBy("feed_file").agg(F.count(F.lit(1)).alias("n_rows"), *failures)
        each = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"failed_{f}").alias("n_failed")) for f in fields])
        return (
            per_file.select("feed_file", "n_rows", F.explode(each).alias("f"))
            .filter(F.col("f.n_failed") > 0)
            .select(F.lit(name).alias("feed"), "feed_file", "f.field", "f.n_failed", "n_rows")
        )

    return one(catalogue_feed, "catalogue", CATALOGUE_CONTRACTS).unionByName(
        one(movement_feed, "movements", MOVEMENT_V1)
    )
