"""Plans stay on the JVM: no Python UDF node in any report, and the ledger is pruned to the columns used."""

import re

import pytest

from larder.operators import validate
from larder.plans import runs
from tests.conftest import data_dir
from tests.factories import LANDED, mov, movement_rows

REPORTS = [
    "stock_by_sku", "movements_by_month", "low_stock_alert", "inventory_status", "stock_by_category",
    "supplier_low_stock", "negative_stock_skus", "dormant_products", "top_moving_skus", "movement_mix_by_sku",
    "daily_net_flow", "stock_as_of", "monthly_closing_stock", "movements_before_publication",
    "approx_active_skus_by_month", "approx_quantity_percentiles", "duplicate_movement_conflicts",
    "reorder_point_forecast", "validate_catalogue_v1", "validate_catalogue_v2", "validate_catalogue_by_version",
    "align_catalogue_to_storage", "validate_movements", "movement_rule_violations", "feed_rejection_summary",
    "custom_contract_validation", "sku_exists_flag", "route_movements", "rejection_rate", "orphan_share",
    "latest_feed_file", "late_arrivals_by_month", "redelivered_feed_rows", "pending_dead_letters", "replay_split",
    "replay_counts", "dead_letter_aging", "pending_stock_delta", "late_product_lag", "dead_letter_dedup",
    "mark_replayed", "catalogue_upsert", "constraint_violations", "catalogue_change_history", "stockout_days",
    "inventory_turnover",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plan(spark, name):
    df = getattr(runs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_stock_report_reads_two_ledger_columns(spark):
    plan = runs.stock_by_sku(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "movements.parquet" in line)
    assert "ReadSchema: struct<sku:string,quantity:int>" in scan


def test_movement_checks_are_short_enough_to_be_compiled(spark, scratch):
    movement_rows(spark, [mov("SKU-00001")], "m.csv", LANDED).write.parquet(f"{scratch}/feed")
    checked = validate.movement_ingest_checks(spark.read.parquet(f"{scratch}/feed"))
    for df in (checked, validate.typed_movements(checked)):
        plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
        assert sizes and max(sizes) < 8000  # the JVM only interprets methods of 8,000 bytes or more
