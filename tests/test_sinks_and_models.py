"""Sinks, schema evolution, caller contracts and the demand model on small made-up rows."""

import datetime as dt
import glob
import os
import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import analytics, forecast
from larder.operators.contracts import Check, Contract, Field, Rule, VersionedContract, exactly, integer_text, member
from larder.operators.tables import products_schema_evolution
from larder.operators.validate import validate
from larder.plans import runs
from larder.plans.incremental import refresh_monthly_report
from larder.schemas import MOVEMENTS
from larder.sources import sinks
from larder.sources.storage import TableStore
from larder.sources.tables import Tables
from tests.conftest import data_dir
from tests.factories import ledger, products
from tests.helpers import rows_of

T0 = dt.datetime(2024, 5, 1)


def test_bulk_load_fails_whole_and_keeps_previous_copy(spark, scratch):
    store = TableStore(spark, scratch, schemas={"copy": MOVEMENTS})
    good = ledger(spark, [{"movement_id": "a", "sku": "SKU-00001", "movement_type": "IN", "quantity": 1, "occurred_at": T0}])
    assert sinks.bulk_load_replace(store, "copy", good, "movement_id", "first").failure is None
    bad = good.unionByName(good)
    result = sinks.bulk_load_replace(store, "copy", bad, "movement_id", "second")
    assert result.rows is None and result.failure.rule == "duplicate_key" and result.failure.key == "a"
    missing = ledger(spark, [{"movement_id": "b", "sku": None, "movement_type": "IN", "quantity": 1, "occurred_at": T0}])
    result = sinks.bulk_load_replace(store, "copy", missing, "movement_id", "third")
    assert result.failure.rule == "not_null:sku" and result.failure.key == "b"
    assert rows_of(store.read("copy")) == rows_of(good)


def test_bulk_load_of_stored_ledger(spark):
    t = Tables(spark, data_dir("sf0.001"))
    ids = [r["movement_id"] for r in t.movements.collect()]
    got = runs.bulk_load_replace(spark, data_dir("sf0.001")).count()
    assert got == (len(ids) if len(set(ids)) == len(ids) else 0)


def test_partitioned_ledger_round_trip_and_touched_months(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    path = f"{scratch}/ledger"
    sinks.write_partitioned_ledger(t.movements, path)
    months = sorted(os.path.basename(p) for p in glob.glob(f"{path}/month=*"))
    expected_months = sorted({f"month={r['m']}" for r in t.movements.select(F.date_format("occurred_at", "yyyy-MM").alias("m")).collect()})
    assert months == expected_months
    before = {m: sorted(os.listdir(f"{path}/{m}")) for m in months}
    extra = ledger(spark, [{"movement_id": "new", "sku": "SKU-00001", "movement_type": "IN", "quantity": 3, "occurred_at": dt.datetime(2024, 3, 3)}])
    sinks.write_partitioned_ledger(extra, path)
    after = {m: sorted(os.listdir(f"{path}/{m}")) for m in months}
    changed = [m for m in months if before[m] != after[m]]
    assert changed == ["month=2024-03"]
    back = sinks.read_partitioned_ledger(spark, path).drop("month")
    assert rows_of(back) == rows_of(t.movements.unionByName(extra))


def test_incremental_report_equals_full_recompute(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    extra = ledger(
        spark,
        [
            {"movement_id": "x1", "sku": "SKU-00001", "movement_type": "IN", "quantity": 3, "occurred_at": dt.datetime(2024, 3, 3)},
            {"movement_id": "x2", "sku": "SKU-00002", "movement_type": "OUT", "quantity": -2, "occurred_at": dt.datetime(2025, 2, 1)},
        ],
    )
    got = refresh_monthly_report(spark, f"{scratch}/r", t.movements, extra)
    assert rows_of(got) == rows_of(analytics.movements_by_month(t.movements.unionByName(extra)))
    again = refresh_monthly_report(spark, f"{scratch}/r", t.movements, extra)
    assert rows_of(again) == rows_of(got)
    more = extra.withColumn("movement_id", F.concat("movement_id", F.lit("b")))
    later = refresh_monthly_report(spark, f"{scratch}/r", t.movements, more, "second")
    assert rows_of(later) == rows_of(analytics.movements_by_month(t.movements.unionByName(extra).unionByName(more)))


def test_incremental_monthly_report_query(spark):
    t = Tables(spark, data_dir("sf0.001"))
    new_rows = runs.ledger_insert(spark, data_dir("sf0.001"))
    expected = analytics.movements_by_month(t.movements.unionByName(new_rows))
    assert rows_of(runs.incremental_monthly_report(spark, data_dir("sf0.001"))) == rows_of(expected)


def test_typed_copy_is_rewritten_only_when_stale(spark, scratch):
    source = f"{scratch}/source"
    ledger(spark, [{"movement_id": "a", "sku": "SKU-00001", "movement_type": "IN", "quantity": 1, "occurred_at": T0}]).write.parquet(source)
    store = TableStore(spark, f"{scratch}/copies", schemas={"typed": MOVEMENTS})
    calls = []

    def convert():
        calls.append(1)
        return spark.read.schema(MOVEMENTS).parquet(source)

    sinks.convert_if_stale(store, "typed", source, convert)
    sinks.convert_if_stale(store, "typed", source, convert)
    assert len(calls) == 1
    later = time.time() + 60
    for f in glob.glob(f"{source}/*.parquet"):
        os.utime(f, (later, later))
    sinks.convert_if_stale(store, "typed", source, convert)
    assert len(calls) == 2


def test_schema_evolution_adds_missing_columns_once(spark):
    old = products(spark, [{"sku": "SKU-00001", "label": "abc", "min_stock": 1}]).drop("supplier_id", "inserted_at")
    evolved = products_schema_evolution(old)
    assert evolved.columns == ["sku", "label", "category", "unit", "min_stock", "published_at", "supplier_id", "inserted_at"]
    assert dict(evolved.dtypes)["supplier_id"] == "string"
    twice = products_schema_evolution(evolved)
    assert twice.dtypes == evolved.dtypes and rows_of(twice) == rows_of(evolved)


def test_caller_defined_versioned_contract(spark):
    # A made-up returns feed with two versions and a cross-field rule.
    v1 = Contract("returns 1", (Field("version", (exactly("1"),)), Field("code", (member(["A", "B"]),)), Field("qty", (integer_text(1),), parse=lambda c: c.try_cast("int"), dtype="int")))
    v2 = Contract(
        "returns 2",
        v1.fields[1:] + (Field("version", (exactly("2"),)), Field("limit", (integer_text(0),), parse=lambda c: c.try_cast("int"), dtype="int")),
        (Check("qty", "above limit", lambda v: v["qty"] <= v["limit"]),),
    )
    contracts = VersionedContract("version", {"1": v1, "2": v2})
    rows = spark.createDataFrame(
        [("1", "A", "3", None), ("2", "B", "3", "5"), ("2", "B", "9", "5"), ("3", "A", "1", "1"), ("1", "C", "0", None)],
        "version string, code string, qty string, limit string",
    )
    out = [(r["is_valid"], r["rejection_reason"]) for r in validate(rows, contracts).collect()]
    assert out == [
        (True, None),
        (True, None),
        (False, "qty: above limit"),
        (False, "version: unknown version"),
        (False, "code: not one of A, B; qty: not a 32-bit integer >= 1"),
    ]
    assert [f.name for f in contracts.storage_fields()] == ["code", "qty", "limit"]


def test_ledger_audit_contract(spark):
    rows = ledger(
        spark,
        [
            {"movement_id": "a", "sku": "SKU-00001", "movement_type": "OUT", "quantity": 4, "reason": "x", "occurred_at": T0, "inserted_at": T0},
            {"movement_id": "b", "sku": "SKU-00001", "movement_type": "IN", "quantity": 4, "reason": "x", "occurred_at": T0, "inserted_at": T0 - dt.timedelta(days=1)},
            {"movement_id": "c", "sku": "SKU-00001", "movement_type": "IN", "quantity": 4, "reason": "x", "occurred_at": T0, "inserted_at": None},
        ],
    )
    from larder.operators.audit import ledger_audit

    out = [(r["movement_id"], r["rejection_reason"]) for r in ledger_audit(rows).collect()]
    assert out == [("a", "quantity: OUT requires quantity < 0"), ("b", "inserted_at: recorded before it occurred"), ("c", None)]


def test_demand_model_matches_least_squares_and_forecasts_held_out_days(spark):
    rng = np.random.default_rng(7)
    days = 120
    truth = {"SKU-00001": (5.0, 0.2), "SKU-00002": (30.0, -0.1)}
    rows, demand = [], {}
    for sku, (a, b) in truth.items():
        y = np.maximum(0, np.round(a + b * np.arange(days) + rng.normal(0, 1.0, days))).astype(int)
        y[::7] = 0  # made-up quiet days with no outbound movement
        demand[sku] = y
        for i, q in enumerate(y):
            if q:
                rows.append({"movement_id": f"{sku}-{i}", "sku": sku, "movement_type": "OUT", "quantity": -int(q), "occurred_at": dt.datetime(2024, 1, 1) + dt.timedelta(days=i, hours=9)})
    train_days, horizon = 90, 7
    full = ledger(spark, rows)
    train = full.filter(F.col("occurred_at") < dt.datetime(2024, 1, 1) + dt.timedelta(days=train_days))
    model = {r["sku"]: r for r in forecast.demand_model(train, history_days=train_days).collect()}
    for sku, y in demand.items():
        hist = y[:train_days]
        slope, intercept = np.polyfit(np.arange(train_days), hist, 1)
        assert model[sku]["demand_trend"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert model[sku]["intercept"] == pytest.approx(intercept, rel=1e-6)
        resid = hist - (intercept + slope * np.arange(train_days))
        assert model[sku]["demand_stddev"] == pytest.approx(np.sqrt((resid**2).sum() / (train_days - 2)), rel=1e-6)
        # Held-out: the next week's demand is close to the forecast.
        held_out = y[train_days : train_days + horizon].sum()
        predicted = sum(intercept + slope * x for x in range(train_days, train_days + horizon))
        assert abs(held_out - predicted) <= 0.25 * max(held_out, 1)
    cat = products(spark, [{"sku": s, "min_stock": 1} for s in truth])
    plan = {r["sku"]: r for r in forecast.reorder_point_forecast(train, cat, history_days=train_days, lead_time_days=horizon).collect()}
    for sku in truth:
        assert plan[sku]["suggested_min_stock"] >= math.ceil(plan[sku]["lead_time_demand"])


def test_report_files_read_back_equal_the_reports(spark):
    from larder.operators import route, validate

    where = data_dir("sf0.001")
    t = Tables(spark, where)
    assert [tuple(r) for r in runs.inventory_report_csv(spark, where).collect()] == [
        tuple(r) for r in analytics.inventory_status(t.movements, t.products).collect()
    ]
    _, rejected = validate.split(validate.catalogue_ingest_checks(route.only_newest_file(t.catalogue_feed)))
    assert rows_of(runs.rejected_rows_csv(spark, where)) == rows_of(rejected)
    appended = runs.ledger_insert(spark, where)
    assert rows_of(runs.history_append(spark, where)) == rows_of(t.movements.unionByName(appended))


def test_rejection_report_json(spark):
    where = data_dir("odd")
    t = Tables(spark, where)
    from larder.operators import route

    expected = [tuple(r) for r in route.rejection_rate(t.movement_feed, t.products).collect()]
    got = [tuple(r)[:3] for r in runs.rejection_report_json(spark, where).collect()]
    assert got == (expected if expected[0][1] else [])
