"""Incremental monthly report over a ledger partitioned by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larder.functions.rows import month_label
from larder.operators.analytics import movements_by_month
from larder.schemas import MOVEMENTS
from larder.sources.storage import APPEND, TableStore, read_run

REPORT_SCHEMA = "month string, movement_type string, nb bigint, total_qty bigint"
MONTHLY = StructType([*MOVEMENTS.fields, StructField("month", StringType(), True)])


def _add(store: TableStore, rows: DataFrame, key: str) -> DataFrame:
    """Append ``rows`` to the ledger as one run with a folder for each month, once for each key."""
    by_month = rows.select(*MOVEMENTS.fieldNames(), month_label("occurred_at").alias("month"))
    store.write(by_month.repartition("month", F.pmod(F.xxhash64("movement_id"), F.lit(8))), "ledger", APPEND, key, ["month"])
    return read_run(store, "ledger", key)


def refresh_monthly_report(
    spark: SparkSession, root: str, movements: DataFrame, new_rows: DataFrame, key: str = "insert"
) -> DataFrame:
    """The monthly report after ``new_rows`` join the ledger, recomputing only touched months.

    ``root`` keeps the ledger and the report between calls; ``movements`` is what
    the first call begins with, later ones ignore it. ``key`` names the insert: a
    repeated call with it adds nothing. The touched months (a short list) are
    recomputed from their own folders; every other month keeps its stored values.
    """
    store = TableStore(spark, root, {}, {"ledger": MONTHLY, "report": REPORT_SCHEMA})
    if not store.has_run("report", "first"):
        store.snapshot(movements_by_month(_add(store, movements, "first")), "report", "first")
    if not store.has_run("report", f"after/{key}"):
        touched = [r["month"] for r in _add(store, new_rows, f"rows/{key}").select("month").distinct().collect()]
        runs = [store.spark.read.schema(MONTHLY).parquet(store.run_path("ledger", r)) for r in store.runs("ledger")]
        ledger = reduce(DataFrame.unionByName, [run.filter(F.col("month").isin(touched)) for run in runs])
        kept = store.read("report").filter(~F.coalesce(F.col("month").isin(touched), F.lit(False)))
        store.snapshot(kept.unionByName(movements_by_month(ledger)), "report", f"after/{key}")
    return store.read("report").orderBy("month", "movement_type")
