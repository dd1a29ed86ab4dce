"""Closing the ledger up to a date: old movements go to an archive, each product's stock is carried forward.

Daily reports then read only the open part. Archived movements still count as stored, so later
ingests take in neither more nor fewer rows than without the close.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.rows import month_label, ntz_literal
from larder.plans.jobs import ARCHIVE, OPENING, Warehouse, is_opening
from larder.schemas import MOVEMENT_COLUMNS
from larder.session import written_once
from larder.sources.storage import APPEND, read_run


class StockChanged(Exception):
    """A close would have changed a product's stock; the open ledger was left as it was."""


def opening_rows(movements: DataFrame, until: datetime, now: datetime) -> DataFrame:
    """One ADJUST row per product with ``movements``, which carries their sum to the instant ``until``."""
    return movements.groupBy("sku").agg(F.sum("quantity").cast("bigint").alias("quantity")).select(
        F.concat(F.lit(OPENING), "sku").alias("movement_id"),
        "sku",
        F.lit("ADJUST").alias("movement_type"),
        "quantity",
        F.lit(None).cast("string").alias("reason"),
        ntz_literal(until).alias("occurred_at"),
        ntz_literal(now).alias("inserted_at"),
    )


def changed_stock(before: DataFrame, after: DataFrame) -> DataFrame:
    """The products whose stock differs between two ledgers, found in one aggregation."""
    signed = [df.select("sku", (F.col("quantity").cast("bigint") * sign).alias("quantity")) for df, sign in ((before, 1), (after, -1))]
    return signed[0].unionByName(signed[1]).groupBy("sku").agg(F.sum("quantity").alias("difference")).filter("difference != 0")


def close_ledger(wh: Warehouse, until: datetime, now: datetime) -> DataFrame:
    """Archive the movements that happened before ``until`` and open the ledger with each product's stock; the open ledger.

    The archive, with a folder for each month, is complete before the open ledger is replaced. A close that
    was stopped can be run again, a finished one isn't repeated. A later close carries earlier openings on
    without archiving them. Raises ``StockChanged`` rather than publish a ledger with another stock.
    """
    store, key = wh.store, f"close/{until.isoformat()}"
    if store.has_run("movements", key):
        return wh.ledger()
    ledger = wh.ledger()
    old: Column = F.coalesce(F.col("occurred_at") < ntz_literal(until), F.lit(False))
    moved = ledger.filter(old & ~is_opening()).withColumns({"quantity": F.col("quantity").cast("int"), "month": month_label("occurred_at")})
    store.write(moved.hint("rebalance", "month"), ARCHIVE, APPEND, key, ["month"], again=True)
    archived = read_run(store, ARCHIVE, key).select(*MOVEMENT_COLUMNS)
    carried = archived.unionByName(ledger.filter(old & is_opening()))
    openings = written_once(opening_rows(carried, until, now), "openings")
    after = ledger.filter(~old).unionByName(openings)
    changed = changed_stock(ledger, after).limit(5).collect()
    if changed:
        raise StockChanged(f"closing up to {until} would change the stock of {[r['sku'] for r in changed]}")
    store.snapshot(after, "movements", key)
    wh.widen_closed_ledger()
    return wh.ledger()
