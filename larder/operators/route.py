"""Route movements against the catalogue and report on the dead letters.

A movement whose product is unknown is an orphan: it is parked as a dead
letter until its product arrives. Membership tests are joins on ``sku``; the
catalogue side is one row per product and is broadcast by Catalyst while its
statistics are small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.joins import flag_membership, keys_present
from larder.functions.rows import asc, first_per_key, month_label, month_start, ntz_literal
from larder.operators.contracts import PENDING, UNKNOWN_SKU
from larder.operators.tables import is_complete, one_movement_per_id
from larder.operators.validate import (
    catalogue_ingest_checks,
    movement_ingest_checks,
    split,
    typed_movements,
    validate_movements,
)
from larder.schemas import MOVEMENT_FEED_COLUMNS
from larder.session import written_once



# Feed files -----------------------------------------------------------------


def newest_file(feed: DataFrame) -> DataFrame:
    """One row (feed_file, landed_at): greatest landed_at, ties to the greatest name."""
    return feed.agg(F.max(F.struct("landed_at", "feed_file")).alias("n")).select(
        F.col("n.feed_file").alias("feed_file"), F.col("n.landed_at").alias("landed_at")
    ).filter(F.col("feed_file").isNotNull())


def only_newest_file(feed: DataFrame) -> DataFrame:
    """The rows of the newest landed file, by name (the newest file is a one-row broadcast)."""
    return feed.join(F.broadcast(newest_file(feed).select("feed_file")), "feed_file", "left_semi")


def feed_files(feed: DataFrame) -> DataFrame:
    """One row per landed file with its row count."""
    return feed.groupBy("feed_file").agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_rows"))


def latest_feed_file(catalogue_feed: DataFrame, movement_feed: DataFrame) -> DataFrame:
    """The newest file of each feed with its landing time and row count."""

    def one(feed: DataFrame, name: str) -> DataFrame:
        newest = feed_files(feed).agg(F.max(F.struct("landed_at", "feed_file", "n_rows")).alias("n"))
        return newest.filter(F.col("n").isNotNull()).select(
            F.lit(name).alias("feed"), "n.feed_file", "n.landed_at", "n.n_rows"
        )

    return one(catalogue_feed, "catalogue").unionByName(one(movement_feed, "movements"))


LATEST_FEED_FILE_SQL = """
WITH f AS (
  SELECT 'catalogue' AS feed, feed_file, MAX(landed_at) AS landed_at, COUNT(*) AS n_rows
  FROM catalogue_feed GROUP BY feed_file
  UNION ALL
  SELECT 'movements', feed_file, MAX(landed_at), COUNT(*) FROM movement_feed GROUP BY feed_file)
SELECT feed, feed_file, landed_at, n_rows FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY feed ORDER BY landed_at DESC, feed_file DESC) AS r FROM f)
WHERE r = 1
"""


def orphan_share(movement_feed: DataFrame, prefix: str = "SKU-9") -> DataFrame:
    """Per movement file: rows, rows whose sku starts with ``prefix``, and their percentage."""
    hit = F.coalesce(F.col("sku").startswith(prefix), F.lit(False))
    return (
        movement_feed.groupBy("feed_file")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(hit).alias("n_orphans"))
        .withColumn("orphan_pct", F.col("n_orphans").cast("double") * 100.0 / F.col("n_rows"))
    )


ORPHAN_SHARE_SQL = """
SELECT feed_file, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE starts_with(sku, 'SKU-9')) AS n_orphans,
       100.0 * COUNT(*) FILTER (WHERE starts_with(sku, 'SKU-9')) / COUNT(*) AS orphan_pct
FROM movement_feed GROUP BY feed_file
"""


# Routing ------------------------------------------------------------------


def usable_movements(movement_feed: DataFrame) -> DataFrame:
    """Feed rows passing the ingest checks (contract plus the ledger's id limit)."""
    valid, _ = split(movement_ingest_checks(movement_feed.select(*MOVEMENT_FEED_COLUMNS)))
    return valid


def accepted_catalogue_rows(catalogue_feed: DataFrame) -> DataFrame:
    valid, _ = split(catalogue_ingest_checks(catalogue_feed))
    return valid


def sku_exists_flag(movement_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct SKU of valid movement rows, flagged 1 when the catalogue has it."""
    valid, _ = split(validate_movements(movement_feed))
    skus = valid.select("sku").distinct()
    flagged = flag_membership(skus, products, "sku", "_known")
    return flagged.select("sku", F.col("_known").cast("int").alias("sku_exists"))


def route_movements(movement_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Valid movement rows with route 'accepted' (known SKU) or 'unknown_sku'."""
    valid, _ = split(validate_movements(movement_feed))
    flagged = flag_membership(valid, products, "sku", "_known")
    route = F.when(F.col("_known"), F.lit("accepted")).otherwise(F.lit(UNKNOWN_SKU))
    return flagged.select(*MOVEMENT_FEED_COLUMNS, route.alias("route"))


def routed_counts(usable: DataFrame, products: DataFrame, *keys: str) -> DataFrame:
    """Usable rows and orphans (unknown SKU), grouped by ``keys``."""
    flagged = flag_membership(usable, products, "sku", "_known")
    counts = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if(~F.col("_known")).alias("rejected_records")
    )
    rate = F.coalesce(F.try_divide(F.col("rejected_records").cast("double"), F.col("total_records")), F.lit(0.0))
    return counts.withColumn("rejection_rate", rate)


def rejection_rate(movement_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Share of the newest file's usable rows that are orphans; one row, 0 when empty."""
    return routed_counts(usable_movements(only_newest_file(movement_feed)), products)


def late_arrivals_by_month(movement_feed: DataFrame) -> DataFrame:
    """Per file, usable rows whose occurrence month is earlier than the file's landing month."""
    rows = typed_movements(usable_movements(movement_feed))
    month = month_start("occurred_at")
    return (
        rows.filter(month < month_start("landed_at"))
        .groupBy("feed_file", month.alias("m"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("quantity").cast("bigint").alias("net_qty"))
        .select("feed_file", month_label("m").alias("month"), "n_rows", "net_qty")
    )


def redelivered_feed_rows(movement_feed: DataFrame, movements: DataFrame) -> DataFrame:
    """Per file: rows, usable rows, and usable rows whose id the ledger already holds."""
    usable = written_once(usable_movements(movement_feed).select("feed_file", "movement_id"), "usable")
    in_ledger = keys_present(movements, usable, "movement_id")
    flagged = flag_membership(usable, in_ledger, "movement_id", "_stored")
    usable_counts = flagged.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("n_usable"), F.count_if("_stored").alias("n_in_ledger")
    )
    totals = movement_feed.groupBy("feed_file").agg(F.count(F.lit(1)).alias("n_rows"))
    return totals.join(usable_counts, "feed_file", "left").select(
        "feed_file",
        "n_rows",
        F.coalesce("n_usable", F.lit(0)).cast("bigint").alias("n_usable"),
        F.coalesce("n_in_ledger", F.lit(0)).cast("bigint").alias("n_in_ledger"),
    )


# Dead letters -------------------------------------------------------------


def pending(dead_letters: DataFrame) -> DataFrame:
    return dead_letters.filter(F.col("status") == PENDING)


def pending_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Parked movements still waiting for their product, in parking order, which is that of their ids."""
    return pending(dead_letters).select(
        "id", "movement_id", "sku", "movement_type", "quantity", "reason", "occurred_at"
    ).orderBy("id")


PENDING_DEAD_LETTERS_SQL = """
SELECT id, movement_id, sku, movement_type, quantity, reason, occurred_at
FROM dead_letters WHERE status = 'PENDING' ORDER BY id
"""


def pending_skus(dead_letters: DataFrame) -> DataFrame:
    """Distinct SKUs that pending dead letters wait for."""
    return pending(dead_letters).select("sku").distinct()


PENDING_SKUS_SQL = "SELECT DISTINCT sku FROM dead_letters WHERE status = 'PENDING'"


def replay_split(dead_letters: DataFrame, products: DataFrame) -> DataFrame:
    """Each pending dead letter, flagged replayable when its SKU is now known."""
    flagged = flag_membership(pending(dead_letters), products, "sku", "replayable")
    return flagged.select("id", "movement_id", "sku", "replayable")


REPLAY_SPLIT_SQL = """
SELECT d.id, d.movement_id, d.sku, d.sku IN (SELECT sku FROM products) AS replayable
FROM dead_letters d WHERE d.status = 'PENDING'
"""


def replay_counts(dead_letters: DataFrame, products: DataFrame) -> DataFrame:
    """Pending rows, how many are replayable now, and how many stay pending."""
    flagged = flag_membership(pending(dead_letters), products, "sku", "_known")
    return flagged.agg(
        F.count(F.lit(1)).alias("total"), F.count_if("_known").alias("replayable")
    ).withColumn("still_pending", F.col("total") - F.col("replayable"))


REPLAY_COUNTS_SQL = """
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE sku IN (SELECT sku FROM products)) AS replayable,
       COUNT(*) - COUNT(*) FILTER (WHERE sku IN (SELECT sku FROM products)) AS still_pending
FROM dead_letters WHERE status = 'PENDING'
"""


def dead_letter_aging(dead_letters: DataFrame, now: datetime) -> DataFrame:
    """Per SKU: pending rows, the oldest parking time, and whole days waited since."""
    at = ntz_literal(now)
    aged = pending(dead_letters).groupBy("sku").agg(
        F.count(F.lit(1)).alias("n_pending"), F.min("rejected_at").alias("oldest_rejected_at")
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("oldest_rejected_at"), at)
    return aged.withColumn("days_waiting", F.floor(micros / F.lit(86_400_000_000)).cast("bigint"))


DEAD_LETTER_AGING_SQL = """
SELECT sku, COUNT(*) AS n_pending, MIN(rejected_at) AS oldest_rejected_at,
       CAST(floor(date_diff('microsecond', MIN(rejected_at), TIMESTAMP '{now}') / 86400000000.0) AS BIGINT)
         AS days_waiting
FROM dead_letters WHERE status = 'PENDING' GROUP BY sku
"""


def replay_candidates(dead_letters: DataFrame) -> DataFrame:
    """Complete pending rows reduced to one per movement id, as a replay chooses them."""
    rows = pending(dead_letters).filter(is_complete())
    return one_movement_per_id(rows.select("movement_id", "sku", "movement_type", "quantity", "reason", "occurred_at"))


def pending_stock_delta(dead_letters: DataFrame, movements: DataFrame) -> DataFrame:
    """Per SKU, what replaying its pending movements (ids not yet stored) would add."""
    candidates = written_once(replay_candidates(dead_letters), "candidates")
    stored = keys_present(movements, candidates, "movement_id")
    fresh = candidates.join(stored, "movement_id", "left_anti")
    return fresh.groupBy("sku").agg(
        F.count(F.lit(1)).alias("n_movements"), F.sum("quantity").cast("bigint").alias("pending_qty")
    )


PENDING_STOCK_DELTA_SQL = """
WITH p AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY movement_id
    ORDER BY occurred_at NULLS FIRST, sku NULLS FIRST, movement_type NULLS FIRST, quantity NULLS FIRST,
             reason NULLS FIRST) AS r
  FROM dead_letters WHERE status = 'PENDING' AND movement_id IS NOT NULL AND sku IS NOT NULL
    AND movement_type IS NOT NULL AND quantity IS NOT NULL AND occurred_at IS NOT NULL)
SELECT sku, COUNT(*) AS n_movements, CAST(SUM(quantity) AS BIGINT) AS pending_qty
FROM p WHERE r = 1 AND movement_id NOT IN (SELECT movement_id FROM movements WHERE movement_id IS NOT NULL)
GROUP BY sku
"""


def late_product_lag(dead_letters: DataFrame, products: DataFrame, catalogue_feed: DataFrame) -> DataFrame:
    """For products arriving after movements were parked for them, how long those waited."""
    waiting = (
        pending(dead_letters)
        .join(products.select("sku"), "sku", "left_anti")
        .groupBy("sku")
        .agg(F.min("occurred_at").alias("first_occurred_at"), F.count(F.lit(1)).alias("n_pending"))
    )
    arrivals = accepted_catalogue_rows(catalogue_feed).groupBy("sku").agg(F.min("landed_at").alias("arrived_at"))
    lag = F.timestamp_diff("MICROSECOND", F.col("first_occurred_at"), F.col("arrived_at")) / F.lit(86_400_000_000.0)
    return waiting.join(arrivals, "sku").select(
        "sku", "first_occurred_at", "arrived_at", "n_pending", lag.cast("double").alias("lag_days")
    )


def dead_letter_dedup(dead_letters: DataFrame) -> DataFrame:
    """Dead letters with repeated parkings of a movement removed, keeping the smallest id."""
    keyed = first_per_key(dead_letters.filter(F.col("movement_id").isNotNull()), ["movement_id"], asc("id"))
    return keyed.unionByName(dead_letters.filter(F.col("movement_id").isNull())).select(*dead_letters.columns)


DEAD_LETTER_DEDUP_SQL = """
SELECT * FROM dead_letters
WHERE movement_id IS NULL OR id IN (SELECT MIN(id) FROM dead_letters WHERE movement_id IS NOT NULL GROUP BY movement_id)
"""
