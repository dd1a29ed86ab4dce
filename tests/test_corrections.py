"""Corrections of redelivered movements and repaired quarantine rows, against a row-at-a-time statement."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from larder.plans import corrections, jobs, runs
from larder.sources.tables import Tables
from tests import simulate
from tests.conftest import data_dir
from tests.factories import dead_letters, ledger, mov, movement_rows, products
from tests.helpers import rows_of

NOW = runs.RUN_TIME
LATER = NOW.replace(month=2)


def backfilled(spark, scratch, folder):
    t = Tables(spark, data_dir(folder))
    wh = jobs.Warehouse(spark, os.path.join(scratch, "state"), {n: t.path(n) for n in ("products", "movements", "dead_letters")})
    jobs.movement_backfill(wh, t.movement_feed)
    return wh, t.movement_feed, {r["sku"] for r in t.products.collect()}


def last_words(feed, known):
    rows, last = [r.asDict() for r in feed.collect()], {}
    for name, _ in simulate.files_in_order(sorted(rows, key=lambda r: r["landed_at"])):
        accepted = [r for r in simulate.usable_movements([r for r in rows if r["feed_file"] == name]) if r["sku"] in known]
        last |= {r["movement_id"]: r for r in simulate.one_per_id(accepted)}
    return last


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrections_make_the_ledger_agree_with_the_last_word(spark, scratch, folder):
    wh, feed, known = backfilled(spark, scratch, folder)
    before, last = wh.ledger().collect(), last_words(feed, known)
    sums = defaultdict(lambda: [0, 0])
    for r in before:
        if r["movement_id"] in last:
            sums[r["movement_id"], r["sku"]][0] += r["quantity"]
    for name, r in last.items():
        sums[name, r["sku"]][1] += r["quantity"]
    expected = sorted(((*key, b, q, q - b) for key, (b, q) in sums.items() if q != b), key=repr)
    assert rows_of(corrections.book_corrections(wh, feed, NOW)) == expected
    added = wh.ledger().filter(F.col("reason") == corrections.CORRECTED).collect()
    assert len(added) == len(expected) and all(r["movement_type"] == "ADJUST" for r in added)
    assert rows_of(wh.ledger().filter(~F.col("reason").eqNullSafe(corrections.CORRECTED))) == sorted(map(tuple, before), key=repr)
    assert corrections.book_corrections(wh, feed, LATER).count() == 0
    assert wh.ledger().count() == len(before) + len(added)


def test_a_movement_that_changes_product_is_taken_from_the_old_one(spark):
    stored = ledger(spark, [{"movement_id": "m", "sku": "SKU-00001", "movement_type": "IN", "quantity": 5}] * 2)
    known = products(spark, [{"sku": "SKU-00001"}, {"sku": "SKU-00002"}])
    feed = movement_rows(spark, [mov("SKU-00002", quantity="7", movement_id="m"), mov("SKU-00003", quantity="9", movement_id="m")])
    found = corrections.movement_corrections(feed, known, stored).drop("occurred_at")
    assert rows_of(found) == [("m", "SKU-00001", 10, 0, -10), ("m", "SKU-00002", 0, 7, 7)]


def repaired_text(r):
    """The repair of one feed row, in plain Python."""
    out = dict(r)
    for c in ("schema_version", "sku", "movement_type", "quantity", "occurred_at"):
        out[c] = None if r[c] is None else r[c].strip(" \t\r\n")
    for c in ("sku", "movement_type"):
        out[c] = None if out[c] is None else "".join(chr(ord(x) - 32) if "a" <= x <= "z" else x for x in out[c])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_rows_join_the_ledger_once(spark, scratch, folder):
    wh, feed, known = backfilled(spark, scratch, folder)
    held = {r["movement_id"] for r in wh.ledger().collect()}
    parked = {r["movement_id"] for r in wh.dead_letters().collect()}
    bad = [r.asDict() for r in wh.quarantine().collect()]
    fixed = [repaired_text(r) for r in bad]
    rows, letters = simulate.ingest_movements(known, held, parked, fixed, NOW)
    run = corrections.repair_quarantine(wh, NOW)
    columns = run.appended.columns
    assert rows_of(run.appended) == sorted((tuple(r[c] for c in columns) for r in rows), key=repr)
    assert wh.dead_letters().filter(F.col("rejected_at") == F.lit(NOW.isoformat(sep=" ")).cast("timestamp_ntz")).count() == len(letters)
    n_fixed = len(simulate.usable_movements(fixed))
    assert wh.store.read("repaired").count() == n_fixed and wh.quarantine().count() == len(bad) - n_fixed
    assert sum(r["repaired"] for r in run.counts.collect()) == n_fixed
    size = wh.ledger().count()
    assert corrections.repair_quarantine(wh, LATER).appended.count() == 0 and wh.ledger().count() == size


def test_only_case_and_white_space_are_repaired(spark, scratch):
    bases = {}
    for name, rows in (
        ("products", products(spark, [{"sku": "SKU-00001", "min_stock": 1}])),
        ("movements", ledger(spark, [])),
        ("dead_letters", dead_letters(spark, [])),
    ):
        bases[name] = f"{scratch}/{name}"
        rows.write.parquet(bases[name])
    wh = jobs.Warehouse(spark, f"{scratch}/state", bases)
    sent = [
        mov(" sku-00001\t", kind="in", quantity=" 4\r\n", movement_id="a"),
        mov("sku-00002", movement_id="b"),  # its product is unknown
        mov("SKU-1", movement_id="c"),
        mov("ſku-00001", movement_id="d"),  # a long s isn't an s
        mov("sku-00001", quantity="four", movement_id="e"),
    ]
    jobs.movement_backfill(wh, movement_rows(spark, sent))
    assert wh.quarantine().count() == 5
    [row] = corrections.repair_quarantine(wh, NOW).appended.collect()
    assert (row["movement_id"], row["sku"], row["movement_type"], row["quantity"]) == ("a", "SKU-00001", "IN", 4)
    assert [r["movement_id"] for r in wh.dead_letters().collect()] == ["b"]
    assert {r["movement_id"]: r["sku"] for r in wh.store.read("repaired").collect()} == {"a": " sku-00001\t", "b": "sku-00002"}
    assert {r["movement_id"] for r in wh.quarantine().filter("rejection_reason is not null").collect()} == {"c", "d", "e"}
