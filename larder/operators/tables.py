"""Table maintenance: each operator takes the current table and returns the next.

Parquet has no MERGE or UPDATE, so upserts, inserts-if-absent and status
updates are joins whose result is written as a new snapshot or appended as a
new run (see ``larder.sources.storage``). Choosing one row per key is an
aggregation (``first_per_key``), which pre-aggregates before it shuffles.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.joins import keys_present
from larder.functions.rows import asc, asc_nulls_last, desc_timestamp, first_per_key, ntz_literal
from larder.operators.contracts import (
    CATALOGUE_CONTRACTS,
    DEAD_LETTER_LIMITS,
    MOVEMENT_LIMITS,
    PENDING,
    PRODUCT_LIMITS,
    REPLAYED,
    UNKNOWN_SKU,
)
from larder.schemas import DEAD_LETTER_COLUMNS, MOVEMENT_COLUMNS, PRODUCT_COLUMNS
from larder.session import written_once

CONTRACT_COLUMNS = ["label", "category", "unit", "min_stock", "supplier_id", "published_at"]
ABANDONED = "ABANDONED"
#: How long a parked movement waits for its product.
WAIT_LIMIT = timedelta(days=180)


def _now(now: datetime):
    return ntz_literal(now)


# Catalogue ----------------------------------------------------------------


def products_schema_evolution(products: DataFrame) -> DataFrame:
    """Add every contract column the stored catalogue lacks, as typed nulls.

    Columns already present keep their values and types; applying it twice
    changes nothing.
    """
    wanted = [(f.name, f.dtype) for f in CATALOGUE_CONTRACTS.storage_fields()] + [("inserted_at", "timestamp_ntz")]
    missing = {name: F.lit(None).cast(dtype) for name, dtype in wanted if name not in products.columns}
    evolved = products.withColumns(missing) if missing else products
    ordered = [name for name, _ in wanted] + [c for c in evolved.columns if c not in dict(wanted)]
    return evolved.select(*ordered)


def catalogue_winners(accepted: DataFrame, keys: tuple[str, ...] = ("sku",)) -> DataFrame:
    """One accepted row per key: newest published_at, then smallest contract values."""
    rows = accepted.select(*keys, *CONTRACT_COLUMNS)
    order = (
        desc_timestamp("published_at")
        + asc("label")
        + asc("category")
        + asc("unit")
        + asc("min_stock")
        + asc("supplier_id")
    )
    return first_per_key(rows, list(keys), order)


def catalogue_upsert(products: DataFrame, accepted: DataFrame, now: datetime) -> DataFrame:
    """The next catalogue after upserting one batch of accepted, typed rows.

    A stored SKU with a winner takes all its contract fields, nulls included,
    and keeps inserted_at; a new SKU gets inserted_at = ``now``; other products
    are unchanged. The merge is one full outer join on ``sku``, choosing by a
    presence marker rather than ``coalesce`` so a null overwrites a value.
    """
    current = products_schema_evolution(products).select(*PRODUCT_COLUMNS).withColumn("_old", F.lit(True))
    winners = catalogue_winners(accepted).withColumn("_new", F.lit(True))
    merged = current.alias("c").join(winners.alias("w"), "sku", "full")
    hit = F.coalesce(F.col("w._new"), F.lit(False))
    out = [F.col("sku")]
    for c in CONTRACT_COLUMNS:
        out.append(F.when(hit, F.col(f"w.{c}")).otherwise(F.col(f"c.{c}")).alias(c))
    known = F.coalesce(F.col("c._old"), F.lit(False))
    out.append(F.when(known, F.col("c.inserted_at")).otherwise(_now(now)).alias("inserted_at"))
    return merged.select(*out).select(*PRODUCT_COLUMNS)


def catalogue_states(products: DataFrame, accepted: DataFrame, n_files: int) -> DataFrame:
    """The catalogue after each of ``n_files`` upserts, one after another: every row with the files it holds for.

    ``accepted`` has the typed rows of all files, with ``_place`` (the file's place in order, from 0), ``_file`` (its number)
    and ``_now``. A row is part of the catalogue from the upsert ``_from`` until before the upsert ``_until``;
    what no file changes is one row, however many files there are. ``_since`` is the number of the file
    that brought the product, -1 for stored ones. See ``catalogue_upsert`` for the rules of one upsert.
    """
    stored = products_schema_evolution(products).select(*PRODUCT_COLUMNS)
    order = Window.partitionBy("sku").orderBy("_place")
    brought = catalogue_winners(accepted, ("sku", "_place", "_file", "_now")).select(
        "sku",
        *CONTRACT_COLUMNS,
        F.col("_place").alias("_from"),
        F.lead("_place", 1, n_files).over(order).alias("_until"),
        F.first("_file").over(order).alias("_first"),
        F.first("_now").over(order).alias("_first_now"),
    )
    known = stored.select("sku", F.col("inserted_at").alias("_stored_at"), F.lit(True).alias("_old"))
    changed = brought.join(known, "sku", "left").withColumns(
        {
            "inserted_at": F.when(F.col("_old"), F.col("_stored_at")).otherwise(F.col("_first_now")),
            "_since": F.when(F.col("_old"), -1).otherwise(F.col("_first")),
        }
    )
    ended = brought.groupBy("sku").agg(F.min("_from").alias("_ended"))
    kept = stored.join(ended, "sku", "left").withColumns(
        {"_from": F.lit(0), "_until": F.coalesce("_ended", F.lit(n_files)), "_since": F.lit(-1)}
    ).filter("_from < _until")
    columns = [*PRODUCT_COLUMNS, "_from", "_until", "_since"]
    return changed.select(*columns).unionByName(kept.select(*columns))


# Ledger ---------------------------------------------------------------------


BATCH_COLUMNS = ["movement_id", "sku", "movement_type", "quantity", "reason", "occurred_at"]


def one_movement_per_id(rows: DataFrame, *first: str) -> DataFrame:
    """One row per movement_id: smallest ``first`` columns, earliest occurred_at, then smallest other fields."""
    order = [*first] + asc("occurred_at") + asc("sku") + asc("movement_type") + asc("quantity") + asc("reason")
    return first_per_key(rows, ["movement_id"], order)


def ledger_insert(accepted: DataFrame, ledger: DataFrame, now: datetime) -> DataFrame:
    """Rows to append: one per accepted movement id that the ledger does not hold.

    The batch is reduced and written once; its ids are then looked up in the
    ledger's id column, which doesn't shuffle unless the batch is large.
    """
    batch = _reduced_batch(accepted)
    stored = keys_present(ledger, batch, "movement_id")
    fresh = batch.join(stored, "movement_id", "left_anti")
    return fresh.withColumn("inserted_at", _now(now)).select(*MOVEMENT_COLUMNS)


def _reduced_batch(rows: DataFrame) -> DataFrame:
    return written_once(one_movement_per_id(rows.select(*BATCH_COLUMNS)), "batch")


def ledger_dedup(movements: DataFrame) -> DataFrame:
    """One row per movement id: the first stored version (earliest inserted_at, nulls last)."""
    order = asc_nulls_last("inserted_at") + asc("occurred_at") + asc("sku") + asc("movement_type") + asc("quantity") + asc("reason")
    return first_per_key(movements.select(*MOVEMENT_COLUMNS), ["movement_id"], order)


LEDGER_DEDUP_SQL = """
SELECT movement_id, sku, movement_type, quantity, reason, occurred_at, inserted_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY movement_id ORDER BY inserted_at NULLS LAST, occurred_at NULLS FIRST,
    sku NULLS FIRST, movement_type NULLS FIRST, quantity NULLS FIRST, reason NULLS FIRST) AS r
  FROM movements) WHERE r = 1
"""


# Dead letters -------------------------------------------------------------


def dead_letter_enqueue(orphans: DataFrame, dead_letters: DataFrame, now: datetime, first_id: int) -> DataFrame:
    """New PENDING dead letters: one per orphan movement id not already parked.

    ``first_id`` is above every stored id.
    """
    batch = _reduced_batch(orphans)
    parked = keys_present(dead_letters, batch, "movement_id")
    return new_dead_letters(batch.join(parked, "movement_id", "left_anti"), _now(now), first_id)


def new_dead_letters(orphans: DataFrame, now: Column, first_id: int, *kept: str) -> DataFrame:
    """Orphans as PENDING dead letters parked at ``now``, with the columns ``kept`` beside.

    New ids are ``first_id`` plus a per-partition offset, which is distinct without a global
    sort. Rows are sorted inside each partition first, so a retried task draws the same ids.
    """
    return orphans.sortWithinPartitions("movement_id").withColumns(
        {
            "id": F.lit(first_id).cast("bigint") + F.monotonically_increasing_id(),
            "rejection_reason": F.lit(UNKNOWN_SKU),
            "rejected_at": now,
            "status": F.lit(PENDING),
        }
    ).select(*DEAD_LETTER_COLUMNS, *kept)


def next_dead_letter_id(dead_letters: DataFrame) -> int:
    """One more than the largest stored id (1 for an empty table)."""
    top = dead_letters.agg(F.max("id").alias("m")).collect()[0]["m"]
    return 1 if top is None else int(top) + 1


def replayable(dead_letters: DataFrame, products: DataFrame) -> DataFrame:
    """Pending dead letters whose SKU the catalogue now holds."""
    return dead_letters.filter(F.col("status") == PENDING).join(products.select("sku").distinct(), "sku", "left_semi")


def mark_replayed(dead_letters: DataFrame, products: DataFrame, now: datetime) -> DataFrame:
    """The next dead-letter table: replayable pending rows become REPLAYED at ``now``."""
    known = products.select("sku").distinct().withColumn("_known", F.lit(True))
    flagged = dead_letters.join(known, "sku", "left")
    hit = (F.col("status") == PENDING) & F.coalesce(F.col("_known"), F.lit(False))
    return flagged.withColumns(
        {
            "status": F.when(hit, F.lit(REPLAYED)).otherwise(F.col("status")),
            "rejected_at": F.when(hit, _now(now)).otherwise(F.col("rejected_at")),
        }
    ).select(*DEAD_LETTER_COLUMNS)


MARK_REPLAYED_SQL = """
SELECT id, movement_id, sku, movement_type, quantity, reason, occurred_at, rejection_reason,
  CASE WHEN status = 'PENDING' AND sku IN (SELECT sku FROM products) THEN TIMESTAMP '{now}' ELSE rejected_at END
    AS rejected_at,
  CASE WHEN status = 'PENDING' AND sku IN (SELECT sku FROM products) THEN 'REPLAYED' ELSE status END AS status
FROM dead_letters
"""


def abandon_dead_letters(dead_letters: DataFrame, now: datetime, limit: timedelta = WAIT_LIMIT) -> DataFrame:
    """The next dead-letter table: rows pending for more than ``limit`` before ``now`` become ABANDONED.

    Each row is judged by its own ``rejected_at``; a null one never expires. A second
    run at the same time changes nothing.
    """
    expired = (F.col("status") == PENDING) & (F.col("rejected_at") < _now(now - limit))
    return dead_letters.withColumn("status", F.when(expired, F.lit(ABANDONED)).otherwise(F.col("status"))).select(*DEAD_LETTER_COLUMNS)


def abandoned_per_sku(before: DataFrame, now: datetime, limit: timedelta = WAIT_LIMIT) -> DataFrame:
    """Per SKU, how many dead letters ``abandon_dead_letters`` gives up (only SKUs with any)."""
    expired = before.filter((F.col("status") == PENDING) & (F.col("rejected_at") < _now(now - limit)))
    return expired.groupBy("sku").agg(F.count(F.lit(1)).alias("n_abandoned"))


ABANDONED_DEAD_LETTERS_SQL = """
WITH judged AS (
  SELECT *, COALESCE(status = 'PENDING' AND rejected_at < TIMESTAMP '{now}' - INTERVAL 180 DAY, FALSE) AS expired
  FROM dead_letters)
SELECT id, movement_id, sku, movement_type, quantity, reason, occurred_at, rejection_reason, rejected_at,
  CASE WHEN expired THEN 'ABANDONED' ELSE status END AS status,
  COUNT(*) FILTER (WHERE expired) OVER (PARTITION BY sku) AS n_abandoned
FROM judged
"""


def replayed_versions(dead_letters: DataFrame, products: DataFrame, now: datetime) -> DataFrame:
    """Only the dead letters a replay changes, in their new REPLAYED version."""
    return replayable(dead_letters, products).withColumns(
        {"status": F.lit(REPLAYED), "rejected_at": _now(now)}
    ).select(*DEAD_LETTER_COLUMNS)


def is_complete() -> Column:
    """Whether a parked movement has every value that the ledger requires."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED["movements"]])


def replay_rows(dead_letters: DataFrame, products: DataFrame, ledger: DataFrame, now: datetime) -> DataFrame:
    """Ledger rows a replay appends: one per id of the complete replayable rows, if not yet stored."""
    return ledger_insert(replayable(dead_letters, products).filter(is_complete()), ledger, now)


# Constraints ----------------------------------------------------------------

REQUIRED = {
    "products": ["sku", "label", "category", "unit", "min_stock", "published_at"],
    "movements": ["movement_id", "sku", "movement_type", "quantity", "occurred_at"],
    "dead_letters": ["id", "sku", "rejection_reason"],
}
KEYS = {"products": "sku", "movements": "movement_id", "dead_letters": "id"}
LIMITS = {"products": PRODUCT_LIMITS, "movements": MOVEMENT_LIMITS, "dead_letters": DEAD_LETTER_LIMITS}


def constraint_violations(products: DataFrame, movements: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Every key, reference, not-null and length violation of the three stored tables.

    Each table is scanned once: a row gives its key, a movement also its product, and whatever is
    missing or too long, and one aggregation counts them all. Only repeated keys and the products
    themselves then meet the catalogue.
    """

    def entry(rule: str, column: str, key: Column | None = None) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), (F.lit(None) if key is None else key).cast("string").alias("key_value"))

    parts = []
    for name, df in {"products": products, "movements": movements, "dead_letters": dead_letters}.items():
        keys = [("duplicate_key", KEYS[name])] + ([("missing_product", "sku")] if name == "movements" else [])
        faults = [(F.col(c).isNull(), entry("not_null", c)) for c in REQUIRED[name]]
        faults += [(F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)), entry("too_long", c)) for c, n in LIMITS[name].items() if c in df.columns]
        present = [(F.col(c).isNotNull(), entry(rule, c, F.col(c))) for rule, c in keys]
        some = F.concat(*[F.when(test, F.array(e)).otherwise(F.slice(F.array(e), 1, 0)) for test, e in present + faults])
        sound = ~reduce(lambda a, b: a | b, [test for test, _ in faults])
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(F.when(sound, F.array(*[e for _, e in present])).otherwise(some))))
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name", "rule", "column_name", "key_value").agg(F.count(F.lit(1)).alias("n_rows"))
    suspects = counts.filter((F.col("rule") != "duplicate_key") | (F.col("n_rows") > 1))
    product = F.when(F.col("rule") == "missing_product", F.col("key_value"))
    known = products.select(F.col("sku").alias("_known")).distinct()
    return suspects.join(known, product == F.col("_known"), "left_anti")
