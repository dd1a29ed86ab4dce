"""The reporting mart against a row-at-a-time choice of versions, and its tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from larder.operators.history import catalogue_change_history
from larder.plans import jobs, mart, runs
from larder.sources.tables import Tables
from tests.conftest import data_dir
from tests.factories import ledger
from tests.helpers import rows_of

FAR = dt.datetime.max


def expected_facts(movements, versions):
    out = []
    for m in movements:
        later = [v for v in versions if v["sku"] == m["sku"] and (v["valid_to"] or FAR) > m["occurred_at"]]
        v = min(later, key=lambda v: v["valid_to"] or FAR, default=None)
        known = [v[c] for c in ("valid_from", *mart.VERSION_COLUMNS)] if v else [None] * 5
        out.append((*[m[c] for c in ("movement_id", "sku", "movement_type", "quantity", "occurred_at")], *known))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_movement_meets_the_version_in_force(spark, scratch, folder):
    t = Tables(spark, data_dir(folder))
    wh = jobs.Warehouse(spark, os.path.join(scratch, "state"), {n: t.path(n) for n in ("products", "movements", "dead_letters")})
    versions = catalogue_change_history(t.products, t.catalogue_feed)
    built = mart.build_mart(wh, versions)
    assert built.failed == {} and rows_of(built.versions) == rows_of(versions)
    assert rows_of(built.facts) == expected_facts(t.movements.collect(), versions.collect())
    # A build with a version twice fails, and readers keep the one before.
    again = mart.build_mart(wh, versions.unionByName(versions.filter("is_current").limit(1)))
    assert again.failed["repeated versions"] == 1 and rows_of(again.facts) == rows_of(built.facts)


def test_versions_whose_times_cross(spark):
    """A stored product may be younger than the first file that changes it."""
    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    rows = [("S", day[4], day[1], "first"), ("S", day[1], day[5], "second"), ("S", day[5], None, "third")]
    versions = spark.createDataFrame(rows, "sku string, valid_from timestamp_ntz, valid_to timestamp_ntz, category string")
    versions = versions.select("*", *[F.lit(None).cast("string").alias(c) for c in mart.VERSION_COLUMNS[1:]])
    moves = ledger(spark, [{"movement_id": str(i), "sku": "S", "occurred_at": d} for i, d in enumerate(day)] + [{"movement_id": "x", "sku": "T", "occurred_at": day[0]}])
    found = {r["movement_id"]: r["category"] for r in mart.movement_facts(moves, versions).collect()}
    assert found == {"0": "first", "1": "second", "2": "second", "3": "second", "4": "second", "5": "third", "6": "third", "7": "third", "x": None}


def test_the_mart_holds_the_whole_ledger_after_a_day(spark):
    facts = runs.inventory_mart(spark, data_dir("sf0.001"))
    appended = runs.daily_inventory_run(spark, data_dir("sf0.001"))
    stock = facts.groupBy("sku").agg(F.sum("quantity").alias("n"))
    assert appended.join(stock, "sku").filter("n != current_stock").count() == 0 and facts.count() > 0
