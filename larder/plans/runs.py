"""Runnable entry points: each takes a session and a folder of Parquet tables.

The folder holds ``products``, ``movements``, ``dead_letters``,
``catalogue_feed`` and ``movement_feed`` as ``<name>.parquet``. Read-only
reports return their DataFrame. Jobs that change state work in a fresh
warehouse folder under the session's shared folder (``spark.checkpoint.dir``),
seeded with the given tables, and return what they wrote, read back.
Jobs use the fixed run time ``RUN_TIME`` unless given another, so that a run
is reproducible; it lies after every landed file.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larder.functions.joins import flag_membership
from larder.operators import analytics, history, periods, route, stockouts, tables, validate, valuation
from larder.operators.audit import ledger_audit
from larder.operators.forecast import reorder_point_forecast as forecast_reorder_points
from larder.plans import closing, corrections, jobs, mart
from larder.plans.incremental import refresh_monthly_report
from larder.schemas import CATALOGUE_FEED, DEAD_LETTERS, MOVEMENTS, TYPED_MOVEMENT_FEED
from larder.session import fresh_dir
from larder.sources import sinks, storage
from larder.sources.storage import TableStore
from larder.sources.tables import Tables
from larder.streaming import jobs as streams

LOG = logging.getLogger(__name__)

# Default run time of the jobs (after every landed feed file).
RUN_TIME = datetime(2025, 1, 1, 0, 0, 0)
CLOSED_UNTIL = datetime(2024, 10, 1)


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def warehouse(spark: SparkSession, folder: str, label: str) -> jobs.Warehouse:
    """A fresh warehouse seeded with the folder's stored tables."""
    t = _t(spark, folder)
    bases = {name: t.path(name) for name in ("products", "movements", "dead_letters")}
    return jobs.Warehouse(spark, fresh_dir(spark, label), bases)


# Reports over the ledger and catalogue ------------------------------------


def stock_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stock_by_sku(_t(spark, folder).movements)


def movements_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.movements_by_month(_t(spark, folder).movements)


def low_stock_alert(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.low_stock_alert(t.movements, t.products)


def inventory_status(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.inventory_status(t.movements, t.products)


def stock_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.stock_by_category(t.movements, t.products)


def supplier_low_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.supplier_low_stock(t.movements, t.products)


def negative_stock_skus(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.negative_stock_skus(_t(spark, folder).movements)


def dormant_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.dormant_products(t.products, t.movements)


def top_moving_skus(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_moving_skus(_t(spark, folder).movements)


def movement_mix_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.movement_mix_by_sku(_t(spark, folder).movements)


def daily_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_net_flow(_t(spark, folder).movements)


def stock_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stock_as_of(_t(spark, folder).movements)


def monthly_closing_stock(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_closing_stock(_t(spark, folder).movements)


def movements_before_publication(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.movements_before_publication(t.movements, t.products)


def approx_active_skus_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_active_skus_by_month(_t(spark, folder).movements)


def approx_quantity_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_quantity_percentiles(_t(spark, folder).movements)


def duplicate_movement_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.duplicate_movement_conflicts(t.movements, t.movement_feed)


def stockout_days(spark: SparkSession, folder: str) -> DataFrame:
    return stockouts.stockout_days(_t(spark, folder).movements)


def inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return stockouts.inventory_turnover(_t(spark, folder).movements)


def stock_status_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return periods.stock_status_history(t.movements, t.products)


def reorder_point_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return forecast_reorder_points(t.movements, t.products)


# Validation -----------------------------------------------------------------


def validate_catalogue_v1(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_catalogue_v1(_t(spark, folder).catalogue_feed)


def validate_catalogue_v2(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_catalogue_v2(_t(spark, folder).catalogue_feed)


def validate_catalogue_by_version(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_catalogue_by_version(_t(spark, folder).catalogue_feed)


def align_catalogue_to_storage(spark: SparkSession, folder: str) -> DataFrame:
    return validate.align_catalogue_to_storage(_t(spark, folder).catalogue_feed)


def validate_movements(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_movements(_t(spark, folder).movement_feed)


def movement_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    return validate.movement_rule_violations(_t(spark, folder).movement_feed)


def feed_rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validate.feed_rejection_summary(t.catalogue_feed, t.movement_feed)


def custom_contract_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger checked against an audit contract of its own."""
    return ledger_audit(_t(spark, folder).movements)


def catalogue_ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    return route_stats(_t(spark, folder).catalogue_feed)


def route_stats(catalogue_feed: DataFrame) -> DataFrame:
    """Valid and rejected rows of the newest catalogue file; skipped when there is none."""
    newest = route.only_newest_file(catalogue_feed)
    checked = validate.catalogue_ingest_checks(newest)
    return checked.agg(
        F.count_if("is_valid").alias("valid"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
        (F.count(F.lit(1)) == 0).alias("skipped"),
    )


# Routing and dead letters -------------------------------------------------


def sku_exists_flag(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return route.sku_exists_flag(t.movement_feed, t.products)


def route_movements(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return route.route_movements(t.movement_feed, t.products)


def rejection_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return route.rejection_rate(t.movement_feed, t.products)


def orphan_share(spark: SparkSession, folder: str) -> DataFrame:
    return route.orphan_share(_t(spark, folder).movement_feed)


def latest_feed_file(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return route.latest_feed_file(t.catalogue_feed, t.movement_feed)


def late_arrivals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return route.late_arrivals_by_month(_t(spark, folder).movement_feed)


def redelivered_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return route.redelivered_feed_rows(t.movement_feed, t.movements)


def pending_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return route.pending_dead_letters(_t(spark, folder).dead_letters)


def pending_skus(spark: SparkSession, folder: str) -> DataFrame:
    return route.pending_skus(_t(spark, folder).dead_letters)


def replay_split(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return route.replay_split(t.dead_letters, t.products)


def replay_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return route.replay_counts(t.dead_letters, t.products)


def dead_letter_aging(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    return route.dead_letter_aging(_t(spark, folder).dead_letters, now)


def pending_stock_delta(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return route.pending_stock_delta(t.dead_letters, t.movements)


def late_product_lag(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return route.late_product_lag(t.dead_letters, t.products, t.catalogue_feed)


def dead_letter_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return route.dead_letter_dedup(_t(spark, folder).dead_letters)


def mark_replayed(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    t = _t(spark, folder)
    return tables.mark_replayed(t.dead_letters, t.products, now)


# Table maintenance ----------------------------------------------------------


def products_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    return tables.products_schema_evolution(_t(spark, folder).products)


def catalogue_upsert(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    t = _t(spark, folder)
    accepted = validate.align_to_storage(route.accepted_catalogue_rows(t.catalogue_feed))
    return tables.catalogue_upsert(t.products, accepted, now)


def _accepted_and_orphans(t: Tables):
    usable = validate.typed_movements(route.usable_movements(t.movement_feed))
    flagged = flag_membership(usable, t.products, "sku", "_known")
    return flagged.filter("_known").drop("_known"), flagged.filter(~F.col("_known")).drop("_known")


def insert_accepted(wh: jobs.Warehouse, t: Tables, now: datetime, key: str) -> DataFrame:
    """Append the feed's accepted rows that the ledger lacks as one run; the run's rows."""
    accepted, _ = _accepted_and_orphans(t)
    wh.store.append(tables.ledger_insert(accepted, wh.ledger(), now), "movements", key)
    return storage.read_run(wh.store, "movements", key)


def enqueue_orphans(wh: jobs.Warehouse, t: Tables, now: datetime, key: str) -> DataFrame:
    """Append the feed's orphans not yet parked as one dead-letter run; the run's rows."""
    _, orphans = _accepted_and_orphans(t)
    parked = wh.dead_letters()
    first = tables.next_dead_letter_id(parked)
    wh.store.append(tables.dead_letter_enqueue(orphans, parked, now, first), "dead_letters", key)
    return storage.read_run(wh.store, "dead_letters", key)


def ledger_insert(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    """Rows the feed adds to the ledger, appended as one run and read back."""
    return insert_accepted(warehouse(spark, folder, "ledger_insert"), _t(spark, folder), now, "insert")


def dead_letter_enqueue(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    """New PENDING dead letters for the feed's orphans, appended as one run and read back."""
    return enqueue_orphans(warehouse(spark, folder, "dead_letter_enqueue"), _t(spark, folder), now, "enqueue")


def ledger_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Compacted ledger, written to a new folder and read back."""
    out = fresh_dir(spark, "ledger_dedup")
    tables.ledger_dedup(_t(spark, folder).movements).write.parquet(out)
    return spark.read.schema(MOVEMENTS).parquet(out)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return tables.constraint_violations(t.products, t.movements, t.dead_letters)


def catalogue_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue written as a snapshot ordered by sku, read back."""
    store = TableStore(spark, fresh_dir(spark, "catalogue_snapshot"), schemas={"products": jobs.PRODUCTS})
    store.snapshot(_t(spark, folder).products.orderBy("sku"), "products", "snapshot")
    return store.read("products").orderBy("sku")


def bulk_load_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger loaded into a keyed copy; no rows when a key is violated."""
    store = TableStore(spark, fresh_dir(spark, "bulk_load"), schemas={"movements_copy": MOVEMENTS})
    result = sinks.bulk_load_replace(store, "movements_copy", _t(spark, folder).movements, "movement_id", "load")
    if result.failure:
        LOG.warning("bulk load of %s failed, the previous copy stays: %s", folder, result.failure)
        return spark.createDataFrame([], MOVEMENTS)
    return result.rows


def abandoned_dead_letters(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME, limit: timedelta = tables.WAIT_LIMIT
) -> DataFrame:
    """Give up movements parked for too long; the stored next table with the count for each product."""
    letters = _t(spark, folder).dead_letters
    store = TableStore(spark, fresh_dir(spark, "abandoned"), schemas={"dead_letters": DEAD_LETTERS})
    store.snapshot(tables.abandon_dead_letters(letters, now, limit), "dead_letters", f"abandon-{now:%Y%m%dT%H%M%S}")
    counts = tables.abandoned_per_sku(letters, now, limit).withColumnRenamed("sku", "_sku")
    rows = store.read("dead_letters")
    counted = rows.join(counts, rows["sku"].eqNullSafe(counts["_sku"]), "left").drop("_sku")
    return counted.fillna(0, ["n_abandoned"])


def abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return valuation.abc_classes(t.movements, t.products)


def stock_age(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.stock_age(_t(spark, folder).movements)


def partitioned_ledger_write(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger written with one folder per month, read back whole."""
    out = fresh_dir(spark, "ledger_by_month")
    sinks.write_partitioned_ledger(_t(spark, folder).movements, out)
    return sinks.read_partitioned_ledger(spark, out)


def feed_to_typed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Typed copy of the movement feed, converted only when the copy is stale."""
    t = _t(spark, folder)
    store = TableStore(spark, fresh_dir(spark, "typed_history"), schemas={"typed": TYPED_MOVEMENT_FEED})
    return sinks.convert_if_stale(store, "typed", t.path("movement_feed"), lambda: validate.feed_to_typed_history(t.movement_feed))


def incremental_monthly_report(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    """Monthly report refreshed after an insert, recomputing only the touched months."""
    t = _t(spark, folder)
    accepted, _ = _accepted_and_orphans(t)
    new_rows = tables.ledger_insert(accepted, t.movements, now)
    return refresh_monthly_report(spark, fresh_dir(spark, "monthly_report"), t.movements, new_rows)


# Reports written to files, read back -------------------------------------------


def rejected_rows_csv(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    """Rejected rows of the newest catalogue file with their reasons, written as CSV and read back."""
    t = _t(spark, folder)
    newest = route.only_newest_file(t.catalogue_feed)
    checked = validate.catalogue_ingest_checks(newest)
    _, rejected = validate.split(checked)
    names = [r["feed_file"] for r in route.newest_file(t.catalogue_feed).collect()]
    schema = StructType([*CATALOGUE_FEED.fields, StructField("rejection_reason", StringType(), True)])
    if not names:
        return spark.createDataFrame([], schema)
    path = sinks.write_rejected_rows(rejected, fresh_dir(spark, "rejected_rows"), names[0], now)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.options(**sinks.CSV_READ).schema(schema).csv(path)


def rejection_report_json(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    """The JSON rejection report of ingesting the newest movement file (none without orphans)."""
    wh = warehouse(spark, folder, "rejection_report")
    run = jobs.ingest_movements(wh, _t(spark, folder).movement_feed, now)
    schema = "total_records bigint, rejected_records bigint, rejection_rate double, timestamp timestamp_ntz"
    if run is None or run.report_path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(run.report_path)


def inventory_report_csv(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    """The stock status report written as a timestamped CSV and read back, in report order."""
    wh = warehouse(spark, folder, "inventory_report")
    schema = "sku string, current_stock bigint, min_stock int, stock_status string"
    if jobs.inventory_analytics(wh, now) is None:
        return spark.createDataFrame([], schema)
    path = f"{wh.reports}/inventory_report_{sinks.stamp(now)}.csv"
    return spark.read.options(**sinks.CSV_READ).schema(schema).csv(path).orderBy("current_stock", "sku")


def history_append(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    """The movement history after appending the feed's accepted rows as a new run."""
    wh = warehouse(spark, folder, "history_append")
    insert_accepted(wh, _t(spark, folder), now, f"append-{sinks.stamp(now)}")
    return wh.ledger()


# Jobs -------------------------------------------------------------------------


def ingest_catalogue(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    wh = warehouse(spark, folder, "ingest_catalogue")
    return jobs.ingest_catalogue(wh, _t(spark, folder).catalogue_feed, now).products


def ingest_movements(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    wh = warehouse(spark, folder, "ingest_movements")
    run = jobs.ingest_movements(wh, _t(spark, folder).movement_feed, now)
    return run.appended if run else spark.createDataFrame([], MOVEMENTS)


def inventory_analytics(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    wh = warehouse(spark, folder, "inventory_analytics")
    report = jobs.inventory_analytics(wh, now)
    return report if report is not None else analytics.inventory_status(wh.ledger(), wh.products())


def replay_rejected(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    wh = warehouse(spark, folder, "replay_rejected")
    return jobs.replay_rejected(wh, now).appended


def catalogue_backfill(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder, "catalogue_backfill")
    return jobs.catalogue_backfill(wh, _t(spark, folder).catalogue_feed)


def movement_backfill(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder, "movement_backfill")
    return jobs.movement_backfill(wh, _t(spark, folder).movement_feed)


def withdraw_movement_file(spark: SparkSession, folder: str, feed_file: str | None = None) -> DataFrame:
    """Backfill all movement files, then take one back (the first by default); the backfill's rows that remain."""
    wh, feed = warehouse(spark, folder, "withdraw_movement_file"), _t(spark, folder).movement_feed
    appended = jobs.movement_backfill(wh, feed)
    first = route.feed_files(feed).agg(F.min(F.struct("landed_at", "feed_file"))["feed_file"]).first()[0]
    return jobs.withdraw_movement_file(wh, feed, feed_file or first) if first else appended


def movement_intake_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all movement files, then account for every row of each."""
    wh, feed = warehouse(spark, folder, "movement_intake_audit"), _t(spark, folder).movement_feed
    jobs.movement_backfill(wh, feed)
    audit = jobs.movement_intake_audit(wh, feed)
    for r in jobs.unaccounted(audit).collect():
        LOG.warning("rows of %s are unaccounted for: %s", r["feed_file"], r.asDict())
    return audit


def movement_corrections(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    """Backfill all movement files, then book what later versions of a movement change."""
    wh, feed = warehouse(spark, folder, "movement_corrections"), _t(spark, folder).movement_feed
    jobs.movement_backfill(wh, feed)
    return corrections.book_corrections(wh, feed, now)


def close_ledger_period(spark: SparkSession, folder: str, until: datetime = CLOSED_UNTIL, now: datetime = RUN_TIME) -> DataFrame:
    """Close the ledger up to ``until``, then backfill all movement files; the open ledger."""
    wh = warehouse(spark, folder, "close_ledger_period")
    closing.close_ledger(wh, until, now)
    jobs.movement_backfill(wh, _t(spark, folder).movement_feed)
    return wh.ledger()


def inventory_mart(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    """Run the daily cycle, then build the reporting mart; its table of movements."""
    wh, t = warehouse(spark, folder, "inventory_mart"), _t(spark, folder)
    jobs.daily_inventory_run(wh, t.catalogue_feed, t.movement_feed, now)
    built = mart.build_mart(wh, history.catalogue_change_history(t.products, t.catalogue_feed))
    if built.failed:
        LOG.warning("the mart of %s failed its tests and isn't published: %s", folder, built.failed)
    return built.facts


def repair_quarantined_movements(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    """Backfill all movement files, then take in the quarantined rows that can be repaired; the ledger rows they add."""
    wh = warehouse(spark, folder, "repair_quarantined_movements")
    jobs.movement_backfill(wh, _t(spark, folder).movement_feed)
    return corrections.repair_quarantine(wh, now).appended


def daily_inventory_run(spark: SparkSession, folder: str, now: datetime = RUN_TIME) -> DataFrame:
    wh = warehouse(spark, folder, "daily_inventory_run")
    t = _t(spark, folder)
    return jobs.daily_inventory_run(wh, t.catalogue_feed, t.movement_feed, now)


def catalogue_change_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return history.catalogue_change_history(t.products, t.catalogue_feed)


# Streams ------------------------------------------------------------------------


def _stream_setup(spark: SparkSession, folder: str, label: str):
    wh = warehouse(spark, folder, label)
    return wh, _t(spark, folder), f"{wh.root}/checkpoints/{label}"


def stream_catalogue_upsert(spark: SparkSession, folder: str) -> DataFrame:
    run = streams.stream_catalogue_upsert
    wh, t, ck = _stream_setup(spark, folder, "stream_catalogue_upsert")
    return run(wh, t.path("catalogue_feed"), ck)


def stream_late_product_replay(spark: SparkSession, folder: str) -> DataFrame:
    run = streams.stream_late_product_replay
    wh, t, ck = _stream_setup(spark, folder, "stream_late_product_replay")
    return run(wh, t.path("catalogue_feed"), ck)


def stream_movement_routing(spark: SparkSession, folder: str) -> DataFrame:
    run = streams.stream_movement_routing
    wh, t, ck = _stream_setup(spark, folder, "stream_movement_routing")
    return run(wh, t.path("movement_feed"), ck)


def stream_movement_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    run = streams.stream_movement_quarantine
    wh, t, ck = _stream_setup(spark, folder, "stream_movement_quarantine")
    return run(spark, t.path("movement_feed"), f"{wh.root}/quarantine", ck)


def stream_rejection_rate(spark: SparkSession, folder: str) -> DataFrame:
    run = streams.stream_rejection_rate
    wh, t, ck = _stream_setup(spark, folder, "stream_rejection_rate")
    return run(wh, t.products, t.path("movement_feed"), ck)


def stream_inventory_status(spark: SparkSession, folder: str) -> DataFrame:
    run = streams.stream_inventory_status
    wh, t, ck = _stream_setup(spark, folder, "stream_inventory_status")
    return run(wh, t.path("movements"), ck)


def stream_low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    run = streams.stream_low_stock_alerts
    wh, t, ck = _stream_setup(spark, folder, "stream_low_stock_alerts")
    return run(wh, t.path("movements"), ck)


def stream_movements_by_month(spark: SparkSession, folder: str) -> DataFrame:
    run = streams.stream_movements_by_month
    wh, t, ck = _stream_setup(spark, folder, "stream_movements_by_month")
    return run(wh, t.path("movements"), ck)
