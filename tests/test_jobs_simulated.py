"""Spark jobs over the stored tables equal a row-at-a-time simulation of the same jobs."""

import datetime as dt
import os

import pytest

from larder.operators import route, validate
from larder.operators import tables as ops
from larder.plans import jobs, runs
from larder.sources.tables import Tables
from tests import simulate
from tests.conftest import data_dir

NOW = runs.RUN_TIME


def load(spark, folder):
    t = Tables(spark, data_dir(folder))
    return t, {
        "products": {r["sku"]: r.asDict() for r in t.products.collect()},
        "movements": [r.asDict() for r in t.movements.collect()],
        "dead_letters": [r.asDict() for r in t.dead_letters.collect()],
        "catalogue_feed": [r.asDict() for r in t.catalogue_feed.collect()],
        "movement_feed": [r.asDict() for r in t.movement_feed.collect()],
    }


def as_rows(rows, columns):
    return sorted((tuple(r[c] for c in columns) for r in rows), key=repr)


PRODUCT_COLS = ["sku", "label", "category", "unit", "min_stock", "supplier_id", "published_at", "inserted_at"]
LEDGER_COLS = ["movement_id", "sku", "movement_type", "quantity", "reason", "occurred_at", "inserted_at"]
PARKED_COLS = ["movement_id", "sku", "movement_type", "quantity", "reason", "occurred_at", "rejection_reason", "rejected_at", "status"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_upsert(spark, folder):
    t, d = load(spark, folder)
    expected = simulate.upsert(d["products"], simulate.accepted_catalogue(d["catalogue_feed"]), NOW)
    got = runs.catalogue_upsert(spark, data_dir(folder)).collect()
    assert as_rows([r.asDict() for r in got], PRODUCT_COLS) == as_rows(expected.values(), PRODUCT_COLS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_catalogue_newest_file(spark, folder):
    t, d = load(spark, folder)
    name, _ = simulate.files_in_order(d["catalogue_feed"])[-1]
    rows = [r for r in d["catalogue_feed"] if r["feed_file"] == name]
    expected = simulate.upsert(d["products"], simulate.accepted_catalogue(rows), NOW)
    got = runs.ingest_catalogue(spark, data_dir(folder)).collect()
    assert as_rows([r.asDict() for r in got], PRODUCT_COLS) == as_rows(expected.values(), PRODUCT_COLS)
    [stats] = runs.catalogue_ingest_stats(spark, data_dir(folder)).collect()
    accepted = len(simulate.accepted_catalogue(rows))
    assert (stats["valid"], stats["rejected"], stats["skipped"]) == (accepted, len(rows) - accepted, False)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_insert_and_enqueue(spark, folder):
    t, d = load(spark, folder)
    ledger_ids = {r["movement_id"] for r in d["movements"]}
    parked_ids = {r["movement_id"] for r in d["dead_letters"]}
    appended, parked = simulate.ingest_movements(d["products"], ledger_ids, parked_ids, d["movement_feed"], NOW)
    got = [r.asDict() for r in runs.ledger_insert(spark, data_dir(folder)).collect()]
    assert as_rows(got, LEDGER_COLS) == as_rows(appended, LEDGER_COLS)
    new = [r.asDict() for r in runs.dead_letter_enqueue(spark, data_dir(folder)).collect()]
    assert as_rows(new, PARKED_COLS) == as_rows(parked, PARKED_COLS)
    top = max(r["id"] for r in d["dead_letters"])
    assert len({r["id"] for r in new}) == len(new) and all(r["id"] > top for r in new)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_movements_newest_file(spark, folder):
    t, d = load(spark, folder)
    name, _ = simulate.files_in_order(d["movement_feed"])[-1]
    rows = [r for r in d["movement_feed"] if r["feed_file"] == name]
    ledger_ids = {r["movement_id"] for r in d["movements"]}
    parked_ids = {r["movement_id"] for r in d["dead_letters"]}
    appended, _ = simulate.ingest_movements(d["products"], ledger_ids, parked_ids, rows, NOW)
    got = [r.asDict() for r in runs.ingest_movements(spark, data_dir(folder)).collect()]
    assert as_rows(got, LEDGER_COLS) == as_rows(appended, LEDGER_COLS)
    usable = simulate.usable_movements(rows)
    orphans = sum(1 for r in usable if r["sku"] not in d["products"])
    [rate] = runs.rejection_rate(spark, data_dir(folder)).collect()
    assert (rate["total_records"], rate["rejected_records"]) == (len(usable), orphans)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay(spark, folder):
    t, d = load(spark, folder)
    ledger_ids = {r["movement_id"] for r in d["movements"]}
    appended, nxt = simulate.replay(d["dead_letters"], d["products"], ledger_ids, NOW)
    got = [r.asDict() for r in runs.replay_rejected(spark, data_dir(folder)).collect()]
    assert as_rows(got, LEDGER_COLS) == as_rows(appended, LEDGER_COLS)
    marked = [r.asDict() for r in runs.mark_replayed(spark, data_dir(folder)).collect()]
    cols = ["id", *PARKED_COLS]
    assert as_rows(marked, cols) == as_rows(nxt, cols)


def simulate_backfills(d):
    products = d["products"]
    for name, landed_at in simulate.files_in_order(d["catalogue_feed"]):
        rows = [r for r in d["catalogue_feed"] if r["feed_file"] == name]
        products = simulate.upsert(products, simulate.accepted_catalogue(rows), landed_at)
    ledger_ids = {r["movement_id"] for r in d["movements"]}
    parked = list(d["dead_letters"])
    appended_all = []
    for name, landed_at in simulate.files_in_order(d["movement_feed"]):
        rows = [r for r in d["movement_feed"] if r["feed_file"] == name]
        appended, new = simulate.ingest_movements(products, ledger_ids, {p["movement_id"] for p in parked}, rows, landed_at)
        appended_all += appended
        ledger_ids |= {r["movement_id"] for r in appended}
        parked += new
    return products, appended_all, parked, ledger_ids


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfills_and_daily_run(spark, folder):
    t, d = load(spark, folder)
    products, appended, parked, ledger_ids = simulate_backfills(d)
    got_products = [r.asDict() for r in runs.catalogue_backfill(spark, data_dir(folder)).collect()]
    assert as_rows(got_products, PRODUCT_COLS) == as_rows(products.values(), PRODUCT_COLS)
    # The movement backfill runs against the stored catalogue, not the backfilled one.
    _, stored_appended, _, _ = simulate_backfills(dict(d, catalogue_feed=[]))
    got = [r.asDict() for r in runs.movement_backfill(spark, data_dir(folder)).collect()]
    assert as_rows(got, LEDGER_COLS) == as_rows(stored_appended, LEDGER_COLS)
    replayed, _ = simulate.replay(parked, products, ledger_ids, NOW)
    stock = {}
    for r in d["movements"] + appended + replayed:
        if r["sku"] in products:
            # SUM skips null quantities (replayed rows are not validated again).
            before = stock.get(r["sku"])
            q = r["quantity"]
            stock[r["sku"]] = before if q is None else (q if before is None else before + q)

    def status(s, m):
        if s is None:
            return "OK"
        return "ALERT" if s == 0 else ("WARNING" if s < m else "OK")

    expected = sorted((k, v, products[k]["min_stock"], status(v, products[k]["min_stock"])) for k, v in stock.items())
    got_status = sorted(tuple(r) for r in runs.daily_inventory_run(spark, data_dir(folder)).collect())
    assert got_status == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_late_product_replay(spark, folder):
    t, d = load(spark, folder)
    products, ledger_ids, parked = d["products"], {r["movement_id"] for r in d["movements"]}, d["dead_letters"]
    appended_all = []
    for name, landed_at in simulate.files_in_order(d["catalogue_feed"]):
        rows = [r for r in d["catalogue_feed"] if r["feed_file"] == name]
        products = simulate.upsert(products, simulate.accepted_catalogue(rows), landed_at)
        appended, parked = simulate.replay(parked, products, ledger_ids, landed_at)
        appended_all += appended
        ledger_ids |= {r["movement_id"] for r in appended}
    got = [r.asDict() for r in runs.stream_late_product_replay(spark, data_dir(folder)).collect()]
    assert as_rows(got, LEDGER_COLS) == as_rows(appended_all, LEDGER_COLS)


def test_insert_and_enqueue_append_once(spark, scratch):
    from larder.sources.tables import Tables as T

    where = data_dir("sf0.001")
    t = T(spark, where)
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"), {n: t.path(n) for n in ("products", "movements", "dead_letters")})
    first = runs.insert_accepted(wh, t, NOW, "one").count()
    parked = runs.enqueue_orphans(wh, t, NOW, "one").count()
    assert runs.insert_accepted(wh, t, NOW, "two").count() == 0
    assert runs.enqueue_orphans(wh, t, NOW, "two").count() == 0
    assert wh.ledger().count() == t.movements.count() + first
    assert wh.dead_letters().count() == t.dead_letters.count() + parked
