"""A closed ledger keeps every product's stock and every movement's id."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.operators import analytics
from larder.plans import closing, corrections, jobs, runs
from larder.sources.tables import Tables
from tests.conftest import data_dir
from tests.helpers import rows_of

NOW, UNTIL = runs.RUN_TIME, runs.CLOSED_UNTIL


def seeded(spark, scratch, label, folder):
    t = Tables(spark, data_dir(folder))
    return jobs.Warehouse(spark, os.path.join(scratch, label), {n: t.path(n) for n in ("products", "movements", "dead_letters")}), t


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_close_then_backfill(spark, scratch, folder):
    open_wh, t = seeded(spark, scratch, "open", folder)
    appended = jobs.movement_backfill(open_wh, t.movement_feed)
    rows, sums = [], Counter()
    for r in map(tuple, t.movements.collect()):
        if r[5] is not None and r[5] < UNTIL:
            sums[r[1]] += r[3]
        else:
            rows.append(r)
    rows += [(f"OPENING-{sku}", sku, "ADJUST", n, None, UNTIL, NOW) for sku, n in sums.items()]
    rows += map(tuple, appended.collect())
    got = runs.close_ledger_period(spark, data_dir(folder))
    assert dict(got.dtypes)["quantity"] == "bigint" and rows_of(got) == sorted(rows, key=repr)
    assert rows_of(analytics.stock_by_sku(got)) == rows_of(analytics.stock_by_sku(open_wh.ledger()))


def test_closing_again_later(spark, scratch):
    wh, t = seeded(spark, scratch, "twice", "sf0.001")
    stock = rows_of(analytics.stock_by_sku(t.movements))
    first = closing.close_ledger(wh, dt.datetime(2024, 4, 1), NOW)
    assert rows_of(closing.close_ledger(wh, dt.datetime(2024, 4, 1), NOW)) == rows_of(first)
    assert len(wh.store.runs("movements")) == 1
    reopened, _ = seeded(spark, scratch, "twice", "sf0.001")
    last = closing.close_ledger(reopened, UNTIL, NOW)
    assert rows_of(analytics.stock_by_sku(last)) == stock
    assert last.filter(F.col("occurred_at") < F.lit(str(UNTIL)).cast("timestamp_ntz")).count() == 0
    assert rows_of(reopened.booked()) == rows_of(t.movements)
    assert reopened.archive().filter("month != date_format(occurred_at, 'yyyy-MM')").count() == 0
    # What was archived is neither taken in nor corrected again.
    plain, _ = seeded(spark, scratch, "plain", "sf0.001")
    for each in (reopened, plain):
        jobs.movement_backfill(each, t.movement_feed)
    assert rows_of(corrections.book_corrections(reopened, t.movement_feed, NOW)) == rows_of(corrections.book_corrections(plain, t.movement_feed, NOW))


def test_a_stopped_close_leaves_the_ledger_and_can_be_repeated(spark, scratch, monkeypatch):
    wh, t = seeded(spark, scratch, "stopped", "sf0.001")
    whole = rows_of(t.movements)
    monkeypatch.setattr(closing, "opening_rows", lambda rows, until, now: rows.limit(0))  # loses the stock carried forward
    with pytest.raises(closing.StockChanged):
        closing.close_ledger(wh, UNTIL, NOW)
    monkeypatch.undo()
    assert wh.store.runs(jobs.ARCHIVE) and rows_of(wh.ledger()) == whole and rows_of(wh.booked()) == whole
    closing.close_ledger(wh, UNTIL, NOW)
    assert rows_of(wh.booked()) == whole and wh.ledger().count() < len(whole)
