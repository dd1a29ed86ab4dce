"""Spark reports against their DuckDB statements over the stored tables."""

import pytest

from larder.operators import analytics, periods, route, stockouts, tables, valuation
from larder.plans import runs
from tests.conftest import data_dir
from tests.helpers import TABLES, duck_rows, rows_of

NOW = runs.RUN_TIME.strftime("%Y-%m-%d %H:%M:%S")

CASES = {
    "stock_by_sku": (runs.stock_by_sku, analytics.STOCK_BY_SKU_SQL),
    "movements_by_month": (runs.movements_by_month, analytics.MOVEMENTS_BY_MONTH_SQL),
    "low_stock_alert": (runs.low_stock_alert, analytics.LOW_STOCK_ALERT_SQL),
    "inventory_status": (runs.inventory_status, analytics.INVENTORY_STATUS_SQL),
    "stock_by_category": (runs.stock_by_category, analytics.STOCK_BY_CATEGORY_SQL),
    "supplier_low_stock": (runs.supplier_low_stock, analytics.SUPPLIER_LOW_STOCK_SQL),
    "negative_stock_skus": (runs.negative_stock_skus, analytics.NEGATIVE_STOCK_SKUS_SQL),
    "dormant_products": (runs.dormant_products, analytics.DORMANT_PRODUCTS_SQL),
    "top_moving_skus": (runs.top_moving_skus, analytics.TOP_MOVING_SKUS_SQL),
    "movement_mix_by_sku": (runs.movement_mix_by_sku, analytics.MOVEMENT_MIX_BY_SKU_SQL),
    "daily_net_flow": (runs.daily_net_flow, analytics.DAILY_NET_FLOW_SQL),
    "stock_as_of": (runs.stock_as_of, analytics.STOCK_AS_OF_SQL),
    "monthly_closing_stock": (runs.monthly_closing_stock, analytics.MONTHLY_CLOSING_STOCK_SQL),
    "movements_before_publication": (runs.movements_before_publication, analytics.MOVEMENTS_BEFORE_PUBLICATION_SQL),
    "duplicate_movement_conflicts": (runs.duplicate_movement_conflicts, analytics.DUPLICATE_MOVEMENT_CONFLICTS_SQL),
    "latest_feed_file": (runs.latest_feed_file, route.LATEST_FEED_FILE_SQL),
    "orphan_share": (runs.orphan_share, route.ORPHAN_SHARE_SQL),
    "pending_dead_letters": (runs.pending_dead_letters, route.PENDING_DEAD_LETTERS_SQL),
    "pending_skus": (runs.pending_skus, route.PENDING_SKUS_SQL),
    "replay_split": (runs.replay_split, route.REPLAY_SPLIT_SQL),
    "replay_counts": (runs.replay_counts, route.REPLAY_COUNTS_SQL),
    "dead_letter_aging": (runs.dead_letter_aging, route.DEAD_LETTER_AGING_SQL.format(now=NOW)),
    "pending_stock_delta": (runs.pending_stock_delta, route.PENDING_STOCK_DELTA_SQL),
    "dead_letter_dedup": (runs.dead_letter_dedup, route.DEAD_LETTER_DEDUP_SQL),
    "mark_replayed": (runs.mark_replayed, tables.MARK_REPLAYED_SQL.format(now=NOW)),
    "ledger_dedup": (runs.ledger_dedup, tables.LEDGER_DEDUP_SQL),
    "stockout_days": (runs.stockout_days, stockouts.STOCKOUT_DAYS_SQL),
    "inventory_turnover": (runs.inventory_turnover, stockouts.INVENTORY_TURNOVER_SQL),
    "abandoned_dead_letters": (runs.abandoned_dead_letters, tables.ABANDONED_DEAD_LETTERS_SQL.format(now=NOW)),
    "abc_classes": (runs.abc_classes, valuation.ABC_CLASSES_SQL),
    "stock_status_history": (runs.stock_status_history, periods.STOCK_STATUS_HISTORY_SQL),
    "stock_age": (runs.stock_age, valuation.STOCK_AGE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    query, sql = CASES[name]
    where = data_dir(folder)
    assert rows_of(query(spark, where)) == duck_rows(where, sql, TABLES)


@pytest.mark.parametrize(
    "name", ["inventory_status", "stock_by_sku", "monthly_closing_stock", "pending_stock_delta", "stockout_days", "inventory_turnover", "stock_age", "stock_status_history"]
)
def test_query_matches_sql_at_larger_scale(spark, name):
    query, sql = CASES[name]
    where = data_dir("sf0.01")
    assert rows_of(query(spark, where)) == duck_rows(where, sql, TABLES)


def test_inventory_status_order(spark):
    rows = runs.inventory_status(spark, data_dir("sf0.001")).collect()
    keys = [(r["current_stock"], r["sku"]) for r in rows]
    assert keys == sorted(keys)
