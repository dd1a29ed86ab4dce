"""Withdrawn movement files, the intake audit, and CSV inboxes with files that arrive in lots."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators import route
from larder.plans import jobs
from larder.schemas import MOVEMENTS
from larder.sources import sinks
from larder.sources.storage import TableStore
from larder.sources.tables import Tables
from tests.conftest import data_dir
from tests.factories import LANDED, mov, movement_rows, products
from tests.helpers import rows_of


def seeded(spark, scratch, label, folder):
    t = Tables(spark, data_dir(folder))
    return jobs.Warehouse(spark, os.path.join(scratch, label), {n: t.path(n) for n in ("products", "movements", "dead_letters")}), t


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_withdrawn_files_leave_no_trace(spark, scratch, folder):
    wh, t = seeded(spark, scratch, "all", folder)
    jobs.movement_backfill(wh, t.movement_feed)
    files = [r["feed_file"] for r in route.feed_files(t.movement_feed).orderBy("landed_at", "feed_file").collect()]
    gone = []
    for name in (files[1], files[0]):
        gone.append(name)
        left = jobs.withdraw_movement_file(wh, t.movement_feed, name)
        clean, _ = seeded(spark, scratch, f"without-{len(gone)}", folder)
        wanted = jobs.movement_backfill(clean, t.movement_feed.filter(~F.col("feed_file").isin(gone)))
        assert rows_of(left) == rows_of(wanted)
        assert rows_of(wh.dead_letters().drop("id")) == rows_of(clean.dead_letters().drop("id"))
    runs = len(wh.store.runs("movements"))
    for name in (gone[-1], "never-landed.csv"):
        assert rows_of(jobs.withdraw_movement_file(wh, t.movement_feed, name)) == rows_of(left)
    assert rows_of(jobs.movement_backfill(wh, t.movement_feed)) == rows_of(left) and len(wh.store.runs("movements")) == runs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_accounts_for_every_row(spark, scratch, folder):
    wh, t = seeded(spark, scratch, "audited", folder)
    appended = jobs.movement_backfill(wh, t.movement_feed).count()
    audit = jobs.movement_intake_audit(wh, t.movement_feed)
    found = audit.collect()
    assert {r["feed_file"]: r["n_rows"] for r in found} == {r["feed_file"]: r["n_rows"] for r in route.feed_files(t.movement_feed).collect()}
    assert all(r["n_rows"] == sum(r[c] for c in jobs.INTAKE_COUNTS) for r in found)
    assert sum(r["n_appended"] for r in found) == appended and jobs.unaccounted(audit).count() == 0
    # A file's run is lost: its rows are in the ledger no more, and the file stands out.
    name, _, key = max(jobs._file_keys(jobs._ordered_files(t.movement_feed), jobs.MOVEMENT_BACKFILL), key=lambda f: {r["feed_file"]: r["n_appended"] for r in found}[f[0]])
    wh.store.append_parts(spark.createDataFrame([], MOVEMENTS).withColumn("_file", F.lit(0)), "movements", "_file", {0: key}, again=True)
    assert name in {r["feed_file"] for r in jobs.unaccounted(jobs.movement_intake_audit(wh, t.movement_feed)).collect()}


GOOD = '"m1",S,IN,5,"a ""b"",\n c ",2024-05-01T10:00:00.000001\nm2,S,OUT,-3,"",2024-05-01T10:00:00\nm3,S,IN,1,,2024-05-01T10:00:00\n'


@pytest.mark.parametrize(
    ("line", "rule", "key"),
    [
        ("m4,S,IN,5,r", "malformed_row", "m4,S,IN,5,r"),
        ("m4,S,IN,5,r,2024-05-01T10:00:00,x", "malformed_row", "m4,S,IN,5,r,2024-05-01T10:00:00,x"),
        ("m4,S,IN,five,r,2024-05-01T10:00:00", "malformed_row", "m4,S,IN,five,r,2024-05-01T10:00:00"),
        ("m4,S,IN,3000000000,r,2024-05-01T10:00:00", "malformed_row", "m4,S,IN,3000000000,r,2024-05-01T10:00:00"),
        ("m4,S,IN,5,r,yesterday", "malformed_row", "m4,S,IN,5,r,yesterday"),
        ("m1,S,IN,5,r,2024-05-01T10:00:00", "duplicate_key", "m1"),
        (",S,IN,5,r,2024-05-01T10:00:00", "not_null:movement_id", "None"),
        ("m4,S,,5,r,2024-05-01T10:00:00", "not_null:movement_type", "m4"),
    ],
)
def test_bad_rows_fail_a_csv_load_as_a_whole(spark, scratch, line, rule, key):
    schema = StructType(MOVEMENTS.fields[:6])
    store = TableStore(spark, f"{scratch}/store", schemas={"copy": schema})
    for name, text in (("good", GOOD), ("bad", GOOD + line + "\n")):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write("occurred_at,reason,quantity,movement_type,sku,movement_id\n" + text)
    load = sinks.bulk_load_csv(store, "copy", f"{scratch}/good.csv", "movement_id", "first")
    before = {r["movement_id"]: r for r in load.rows.collect()}
    assert before["m1"]["reason"] == 'a "b",\n c ' and before["m1"]["occurred_at"].microsecond == 1
    assert (before["m2"]["reason"], before["m3"]["reason"]) == ("", None)
    failed = sinks.bulk_load_csv(store, "copy", f"{scratch}/bad.csv", "movement_id", "second")
    assert failed.rows is None and (failed.failure.rule, str(failed.failure.key)) == (rule, key)
    assert {r["movement_id"]: r for r in store.read("copy").collect()} == before


def test_a_withdrawal_reads_all_changed_files_together(spark, scratch, monkeypatch):
    read, calls = jobs.read_run, []
    monkeypatch.setattr(jobs, "read_run", lambda *args: calls.append(args) or read(*args))
    used = []
    for n in (1, 4):  # made-up later files, each of which brings one of the first file's movements again and one of its own
        wh = jobs.Warehouse(spark, f"{scratch}/{n}")
        wh.store.snapshot(products(spark, [{"sku": "SKU-00001", "min_stock": 1}]), "products", "known")
        feed = movement_rows(spark, [mov("SKU-00001", movement_id=f"m{i}") for i in range(n)], "first.csv", LANDED)
        for i in range(n):
            again = [mov("SKU-00001", movement_id=f"m{i}"), mov("SKU-00001", movement_id=f"own{i}")]
            feed = feed.unionByName(movement_rows(spark, again, f"later{i}.csv", LANDED + timedelta(hours=i + 1)))
        jobs.movement_backfill(wh, feed)
        calls.clear()
        left = jobs.withdraw_movement_file(wh, feed, "first.csv")
        used.append(len(calls))
        times = {r["movement_id"]: r["inserted_at"] for r in left.collect()}
        assert times == {f"{name}{i}": LANDED + timedelta(hours=i + 1) for name in ("m", "own") for i in range(n)}
        assert left.count() == 2 * n
    assert used[0] == used[1]
