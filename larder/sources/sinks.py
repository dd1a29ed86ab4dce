"""Report writers and copies of the ledger.

Every writer takes its target folder from the caller and writes a new folder
(never over a path being read). Reports are plain CSV or JSON folders.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larder.functions.rows import month_label, ntz_literal
from larder.schemas import MOVEMENTS
from larder.session import written_once
from larder.sources.inbox import read_csv_by_position
from larder.sources.storage import TableStore, at_once, exists, list_names, modification_time, rename, write_text

CSV_WRITE = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {"header": "true", "escape": '"', "multiLine": "true"}


def stamp(now: datetime) -> str:
    return now.strftime("%Y%m%dT%H%M%S")


def has_rows(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


def _target(spark: SparkSession, path: str) -> str | None:
    """Where to write a report: None when a complete one is already there.

    A report folder left incomplete by a failed attempt is not touched; the
    retry writes a sibling folder instead.
    """
    if exists(spark, f"{path}/_SUCCESS"):
        return None
    if exists(spark, path):
        stem, dot, ext = path.rpartition(".")
        return f"{stem}-retry-{uuid.uuid4().hex[:8]}.{ext}" if dot else f"{path}-retry-{uuid.uuid4().hex[:8]}"
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write a CSV report folder once; a complete one is kept as it is."""
    target = _target(df.sparkSession, path)
    if target is not None:
        df.write.options(**CSV_WRITE).mode("errorifexists").csv(target)
    return target or path


def write_rejected_rows(
    rejected: DataFrame, folder: str, feed_file: str, now: datetime, known: bool = False
) -> str | None:
    """Rejected rows with their reason as ``<stem>_rejected_<time>.csv``, if any.

    ``known`` says the caller has already counted rows, so no check runs.
    """
    if not known and not has_rows(rejected):
        return None
    stem = feed_file.rsplit(".", 1)[0]
    return write_csv(rejected, f"{folder.rstrip('/')}/{stem}_rejected_{stamp(now)}.csv")


def write_rejected_files(rejected: DataFrame, folder: str, part: str, files: dict[int, tuple[str, datetime]]) -> None:
    """Reports like those of ``write_rejected_rows`` for many files at once, without a job for each.

    Column ``part`` holds the number of a row's file in ``files``, which gives names and times. A
    complete report is kept; files without rejected rows get none.
    """
    spark, staged = rejected.sparkSession, f"{folder.rstrip('/')}/_parts-{uuid.uuid4().hex}"
    rejected.hint("rebalance", part).write.options(**CSV_WRITE).partitionBy(part).csv(staged)

    def move(name: str) -> None:
        feed_file, now = files[int(name.partition("=")[2])]
        target = _target(spark, f"{folder.rstrip('/')}/{feed_file.rsplit('.', 1)[0]}_rejected_{stamp(now)}.csv")
        if target is not None:
            rename(spark, f"{staged}/{name}", target)
            write_text(spark, f"{target}/_SUCCESS", "")

    at_once(move, [name for name in list_names(spark, staged) if name.startswith(f"{part}=")])


def write_json_report(report: DataFrame, path: str, now: datetime) -> str:
    """A one-row aggregate plus its ``timestamp`` as a JSON folder, written once."""
    target = _target(report.sparkSession, path)
    if target is not None:
        report.withColumn("timestamp", ntz_literal(now)).coalesce(1).write.mode("errorifexists").json(target)
    return target or path


def write_json_reports(reports: DataFrame, folder: str, name: str, at: str) -> list[str]:
    """Each row of ``reports`` as a JSON report like those of ``write_json_report``, without a job for each.

    Columns ``name`` and ``at`` hold a report's name and time. One row per landed file passes through the
    session; a complete report is kept.
    """
    spark = reports.sparkSession
    body = F.to_json(F.struct(*[c for c in reports.columns if c not in (name, at)], F.col(at).alias("timestamp")))

    def write(path: str, text: str) -> str:
        target = _target(spark, path)
        if target is not None:
            write_text(spark, f"{target}/part-00000.json", text + "\n")
            write_text(spark, f"{target}/_SUCCESS", "")
        return target or path

    return at_once(lambda r: write(f"{folder.rstrip('/')}/{r[name]}", r["body"]), reports.select(name, body.alias("body")).collect())


def write_inventory_report(report: DataFrame, folder: str, now: datetime) -> str:
    """The stock status report as ``inventory_report_<time>.csv`` with a header."""
    return write_csv(report, f"{folder.rstrip('/')}/inventory_report_{stamp(now)}.csv")


def write_partitioned_ledger(movements: DataFrame, path: str) -> str:
    """Ledger rows under one ``month=yyyy-MM`` folder per month of occurrence.

    Rows are appended, so adding rows writes files only into the months they
    touch; a reader that filters on ``month`` reads only those folders. Tasks are
    dealt out by month, large months among several, so files stay few.
    """
    movements.withColumn("month", month_label("occurred_at")).hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(path)
    return path


def read_partitioned_ledger(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    schema = StructType([*MOVEMENTS.fields, StructField("month", StringType(), True)])
    df = spark.read.schema(schema).parquet(path)
    return df.filter(F.col("month").isin(months)) if months is not None else df


class LoadFailed(Exception):
    """A bulk load found a key violation; nothing was replaced."""

    def __init__(self, rule: str, key: str | None):
        super().__init__(f"{rule}: {key}")
        self.rule = rule
        self.key = key


@dataclass
class BulkLoad:
    rows: DataFrame | None
    failure: LoadFailed | None


BAD_ROW = "_bad"
REQUIRED_LEDGER = ["movement_id", "sku", "movement_type", "quantity", "occurred_at"]


def bulk_load_replace(store: TableStore, table: str, rows: DataFrame, key: str, run_key: str) -> BulkLoad:
    """Replace a keyed copy with ``rows``, or fail as a whole on any key violation.

    One aggregation finds a repeated key or a null required column; only when
    there is none is the new copy written, as a new snapshot run, so the
    previous copy stays readable until the new one is complete.
    """
    dup = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).collect()
    if dup:
        return BulkLoad(None, LoadFailed("duplicate_key", str(dup[0][key])))
    nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_LEDGER if c in rows.columns]).collect()[0]
    for c in nulls.asDict():
        if nulls[c]:
            bad = rows.filter(F.col(c).isNull()).select(key).limit(1).collect()
            return BulkLoad(None, LoadFailed(f"not_null:{c}", None if not bad else str(bad[0][key])))
    store.snapshot(rows, table, run_key)
    return BulkLoad(store.read(table), None)


def bulk_load_csv(store: TableStore, table: str, path: str, key: str, run_key: str) -> BulkLoad:
    """Replace a keyed table with the rows of a CSV, bound by position to the table's schema, or fail as a whole.

    The file is parsed once. A row that doesn't fit the columns fails the load and is named by its text, a
    repeated key or missing value by its key; the previous table then stays.
    """
    rows = written_once(read_csv_by_position(store.spark, path, store.schemas[table], BAD_ROW), "load")
    bad = rows.filter(F.col(BAD_ROW).isNotNull()).select(BAD_ROW).limit(1).collect()
    if bad:
        return BulkLoad(None, LoadFailed("malformed_row", bad[0][0]))
    return bulk_load_replace(store, table, rows.drop(BAD_ROW), key, run_key)


def convert_if_stale(store: TableStore, table: str, source_path: str, convert) -> DataFrame:
    """Typed copy of ``source_path``; rewritten only when the source is newer than the copy.

    ``convert`` maps the source to the typed DataFrame. Freshness compares
    modification times, so an up-to-date copy is read back without any work.
    """
    spark = store.spark
    source_time = modification_time(spark, source_path) or 0
    runs = store.runs(table)
    if runs and exists(spark, store.run_path(table, runs[-1])):
        copy_time = modification_time(spark, store.run_path(table, runs[-1])) or 0
        if copy_time >= source_time:
            return store.read(table)
    store.snapshot(convert(), table, f"source-{source_time}")
    return store.read(table)
