"""Many landed files are taken in as one set, with the results of taking them in one after another."""

import itertools
import os
import threading
import uuid
from datetime import timedelta
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from larder.plans import jobs
from larder.sources import sinks, storage
from tests.factories import LANDED, cat, catalogue_rows, dead_letters, mov, movement_rows, products
from tests.helpers import rows_of


def last_job(spark) -> int:
    """The number of a Spark job that is run to find it out."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "count jobs")
    spark.range(1).count()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def feeds(spark, n):
    """``n`` made-up files of each feed; catalogue file i brings product i, which movement files ask for from the start."""
    hours = [LANDED + timedelta(hours=i) for i in range(n)]
    catalogue = [catalogue_rows(spark, [cat(f"SKU-0000{i}", label=f"f{i}"), cat("SKU-00000", label=f"f{i}"), cat("bad")], f"c{i}.csv", at) for i, at in enumerate(hours)]
    rows = [[mov(f"SKU-0000{(i + k) % n}", movement_id=f"m{i + 2 * k}") for k in range(3)] + [mov("x")] for i in range(n)]
    movements = [movement_rows(spark, some, f"m{i}.csv", at + timedelta(minutes=1)) for i, (some, at) in enumerate(zip(rows, hours, strict=True))]
    return catalogue, movements


def seeded(spark, folder):
    wh = jobs.Warehouse(spark, folder)
    wh.store.snapshot(products(spark, [{"sku": "SKU-00000", "min_stock": 1}]), "products", "known")
    waiting = [{"id": i, "movement_id": f"w{i}", "sku": f"SKU-0000{i}", "movement_type": "IN", "quantity": 1, "occurred_at": LANDED, "status": "PENDING"} for i in range(4)]
    wh.store.snapshot(dead_letters(spark, waiting), "dead_letters", "waiting")
    return wh


def test_every_file_leaves_its_own_snapshot_and_rejects(spark, scratch):
    catalogue, _ = feeds(spark, 4)
    many, one = seeded(spark, f"{scratch}/many"), seeded(spark, f"{scratch}/one")
    jobs.catalogue_backfill(many, reduce(DataFrame.unionByName, catalogue))
    for i, rows in enumerate(catalogue):
        jobs.ingest_catalogue_file(one, rows, f"c{i}.csv", LANDED + timedelta(hours=i), f"one/{i}")
    snapshots = [[rows_of(wh.store.rows_of("products", [run])) for run in wh.store.runs("products")] for wh in (many, one)]
    assert snapshots[0] == snapshots[1] and len(snapshots[0]) == 5
    rejects = [{name: rows_of(spark.read.csv(f"{wh.reports}/rejected_catalogue/{name}", header=True)) for name in os.listdir(f"{wh.reports}/rejected_catalogue") if name[0] != "_"} for wh in (many, one)]
    assert rejects[0] == rejects[1] and len(rejects[0]) == 4


def write_inboxes(feed, inbox):
    os.makedirs(inbox)
    for i, rows in enumerate(feed):
        first = rows.first()
        frame = rows.drop("feed_file", "landed_at").toPandas()
        frame.to_csv(f"{inbox}/{first['feed_file']}", index=False)
        at = (first["landed_at"] - LANDED).total_seconds() + 1_700_000_000
        os.utime(f"{inbox}/{first['feed_file']}", (at, at))


def only_together(monkeypatch, module, name):
    """Let the first four calls of a file function go on only once all four are under way."""
    real, met, calls = getattr(module, name), threading.Barrier(4, timeout=20), itertools.count()

    def call(*args):
        if next(calls) < 4:
            met.wait()
        return real(*args)

    monkeypatch.setattr(module, name, call)


def test_runs_are_moved_at_once_and_complete_in_order(spark, scratch, monkeypatch):
    only_together(monkeypatch, storage, "write_text")
    store = storage.TableStore(spark, f"{scratch}/a, b", schemas={"t": "v int"})
    keys = {3: "job/c", 1: "job/a", 2: "job/b", 0: "job/none"}
    store.append_parts(spark.createDataFrame([(10, 1), (20, 2), (30, 3)], "v int, part int"), "t", "part", keys)
    again = storage.TableStore(spark, f"file:{scratch}/a, b", schemas={"t": "v int"})
    assert [run.key for run in again.runs("t")] == [storage.digest(key) for key in keys.values()]
    assert [rows_of(storage.read_run(again, "t", key)) for key in keys.values()] == [[(30,)], [(10,)], [(20,)], []]


def test_reports_of_many_files_are_written_at_once(spark, scratch, monkeypatch):
    only_together(monkeypatch, sinks, "write_text")
    reports = spark.range(4).selectExpr("id", "concat('r', id, '.json') as name", "timestamp_ntz'2024-02-01 00:00:00' as at")
    paths = sinks.write_json_reports(reports, scratch, "name", "at")
    assert sorted(r["id"] for r in spark.read.json(paths).collect()) == [0, 1, 2, 3]


def test_files_of_many_runs_are_listed_once(spark, scratch):
    store = storage.TableStore(spark, scratch, schemas={"t": "v int"})
    n = storage.LISTED_BY_SPARK + 1
    store.append_parts(spark.range(n).selectExpr("cast(id as int) v", "cast(id as int) part"), "t", "part", {i: f"job/{i}" for i in range(n)})
    assert store.read("t").count() == n
    store.append(spark.createDataFrame([(n,)], "v int"), "t", "other")
    idle, before = last_job(spark), last_job(spark)
    again = store.read("t")
    assert last_job(spark) - before == before - idle
    assert sorted(r["v"] for r in again.collect()) == list(range(n + 1))
    assert rows_of(store.read_runs("t", "job")) == rows_of(again.filter(f"v < {n}"))
    assert store.rows_per_run("t", ["job/3", "other", "none"]) == {"job/3": 1, "other": 1, "none": 0}
