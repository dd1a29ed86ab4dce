"""Stock and movement reports over the ledger and the catalogue.

Every report aggregates the ledger before it meets the catalogue: the ledger
is the large table, and a partial (map-side) aggregate shrinks it to one row
per key and task before any shuffle, so a product that carries a third of all
movements costs no more than any other. Joins with the catalogue are left to
Catalyst, which broadcasts the catalogue while its statistics say it is small
and falls back to a shuffle join when it is not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.rows import month_label, month_start, ntz_literal


def _stock(movements: DataFrame, name: str = "current_stock") -> DataFrame:
    return movements.groupBy("sku").agg(F.sum("quantity").cast("bigint").alias(name))


def stock_status(stock: str = "current_stock", minimum: str = "min_stock"):
    """ALERT at exactly 0, else WARNING below the threshold, else OK."""
    return (
        F.when(F.col(stock) == 0, "ALERT")
        .when(F.col(stock) < F.col(minimum), "WARNING")
        .otherwise("OK")
    )


def stock_by_sku(movements: DataFrame) -> DataFrame:
    """Net stock per SKU over the whole ledger, lowest first."""
    return _stock(movements).orderBy("current_stock", "sku")


STOCK_BY_SKU_SQL = """
SELECT sku, CAST(SUM(quantity) AS BIGINT) AS current_stock
FROM movements GROUP BY sku ORDER BY current_stock, sku
"""


def movements_by_month(movements: DataFrame) -> DataFrame:
    """Row count and net quantity per month of occurrence and movement type."""
    return (
        movements.groupBy(month_start("occurred_at").alias("m"), "movement_type")
        .agg(F.count(F.lit(1)).alias("nb"), F.sum("quantity").cast("bigint").alias("total_qty"))
        .select(month_label("m").alias("month"), "movement_type", "nb", "total_qty")
        .orderBy("month", "movement_type")
    )


MOVEMENTS_BY_MONTH_SQL = """
SELECT strftime(occurred_at, '%Y-%m') AS month, movement_type,
       COUNT(*) AS nb, CAST(SUM(quantity) AS BIGINT) AS total_qty
FROM movements GROUP BY 1, 2 ORDER BY 1, 2
"""


def _status_rows(movements: DataFrame, products: DataFrame, *extra: str) -> DataFrame:
    stock = _stock(movements)
    return stock.join(products.select("sku", "min_stock", *extra), "sku").withColumn(
        "stock_status", stock_status()
    )


def inventory_status(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Stock, threshold and status of every catalogue product with movements."""
    return (
        _status_rows(movements, products)
        .select("sku", "current_stock", "min_stock", "stock_status")
        .orderBy("current_stock", "sku")
    )


INVENTORY_STATUS_SQL = """
WITH stock AS (SELECT sku, CAST(SUM(quantity) AS BIGINT) AS current_stock FROM movements GROUP BY sku)
SELECT s.sku, s.current_stock, p.min_stock,
       CASE WHEN s.current_stock = 0 THEN 'ALERT'
            WHEN s.current_stock < p.min_stock THEN 'WARNING' ELSE 'OK' END AS stock_status
FROM stock s JOIN products p ON p.sku = s.sku
ORDER BY s.current_stock, s.sku
"""


def low_stock_alert(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue products whose stock is strictly below their threshold."""
    stock = _stock(movements, "stock")
    return (
        stock.join(products.select("sku", "min_stock"), "sku")
        .filter(F.col("stock") < F.col("min_stock"))
        .select("sku", "stock", "min_stock")
        .orderBy("stock", "sku")
    )


LOW_STOCK_ALERT_SQL = """
WITH stock AS (SELECT sku, CAST(SUM(quantity) AS BIGINT) AS stock FROM movements GROUP BY sku)
SELECT s.sku, s.stock, p.min_stock FROM stock s JOIN products p ON p.sku = s.sku
WHERE s.stock < p.min_stock ORDER BY s.stock, s.sku
"""


def stock_by_category(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: products with movements, their total stock, and status counts."""
    rows = _status_rows(movements, products, "category")
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum("current_stock").cast("bigint").alias("total_stock"),
        F.count_if(F.col("stock_status") == "ALERT").alias("n_alert"),
        F.count_if(F.col("stock_status") == "WARNING").alias("n_warning"),
        F.count_if(F.col("stock_status") == "OK").alias("n_ok"),
    )


STOCK_BY_CATEGORY_SQL = """
WITH stock AS (SELECT sku, CAST(SUM(quantity) AS BIGINT) AS current_stock FROM movements GROUP BY sku),
s AS (
  SELECT p.category, s.current_stock,
         CASE WHEN s.current_stock = 0 THEN 'ALERT'
              WHEN s.current_stock < p.min_stock THEN 'WARNING' ELSE 'OK' END AS st
  FROM stock s JOIN products p ON p.sku = s.sku)
SELECT category, COUNT(*) AS n_products, CAST(SUM(current_stock) AS BIGINT) AS total_stock,
       COUNT(*) FILTER (WHERE st = 'ALERT') AS n_alert,
       COUNT(*) FILTER (WHERE st = 'WARNING') AS n_warning,
       COUNT(*) FILTER (WHERE st = 'OK') AS n_ok
FROM s GROUP BY category
"""


def supplier_low_stock(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Per supplier: products with movements, and how many are ALERT or WARNING."""
    rows = _status_rows(movements, products.filter(F.col("supplier_id").isNotNull()), "supplier_id")
    return rows.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if(F.col("stock_status") == "ALERT").alias("n_alert"),
        F.count_if(F.col("stock_status") == "WARNING").alias("n_warning"),
    )


SUPPLIER_LOW_STOCK_SQL = """
WITH stock AS (SELECT sku, CAST(SUM(quantity) AS BIGINT) AS current_stock FROM movements GROUP BY sku),
s AS (
  SELECT p.supplier_id,
         CASE WHEN s.current_stock = 0 THEN 'ALERT'
              WHEN s.current_stock < p.min_stock THEN 'WARNING' ELSE 'OK' END AS st
  FROM stock s JOIN products p ON p.sku = s.sku WHERE p.supplier_id IS NOT NULL)
SELECT supplier_id, COUNT(*) AS n_products,
       COUNT(*) FILTER (WHERE st = 'ALERT') AS n_alert,
       COUNT(*) FILTER (WHERE st = 'WARNING') AS n_warning
FROM s GROUP BY supplier_id
"""


def negative_stock_skus(movements: DataFrame) -> DataFrame:
    """SKUs whose net stock is below zero, with their row and OUT counts."""
    return (
        movements.groupBy("sku")
        .agg(
            F.sum("quantity").cast("bigint").alias("current_stock"),
            F.count(F.lit(1)).alias("n_movements"),
            F.count_if(F.col("movement_type") == "OUT").alias("n_out"),
        )
        .filter(F.col("current_stock") < 0)
    )


NEGATIVE_STOCK_SKUS_SQL = """
SELECT sku, CAST(SUM(quantity) AS BIGINT) AS current_stock, COUNT(*) AS n_movements,
       COUNT(*) FILTER (WHERE movement_type = 'OUT') AS n_out
FROM movements GROUP BY sku HAVING SUM(quantity) < 0
"""


def moved_skus(movements: DataFrame) -> DataFrame:
    """Distinct SKUs of the ledger (a partial aggregate, one row per SKU and task)."""
    return movements.select("sku").distinct()


def dormant_products(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Catalogue products with no movement at all."""
    return products.join(moved_skus(movements), "sku", "left_anti").select(
        "sku", "label", "category", "min_stock", "published_at"
    )


DORMANT_PRODUCTS_SQL = """
SELECT sku, label, category, min_stock, published_at FROM products p
WHERE NOT EXISTS (SELECT 1 FROM movements m WHERE m.sku = p.sku)
"""


def top_moving_skus(movements: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` SKUs with the most movements in each month of occurrence."""
    per_month = movements.groupBy(month_start("occurred_at").alias("m"), "sku").agg(
        F.count(F.lit(1)).alias("n_movements"), F.sum("quantity").cast("bigint").alias("net_qty")
    ).withColumn("month", month_label("m"))
    rank = F.row_number().over(Window.partitionBy("m").orderBy(F.desc("n_movements"), "sku"))
    return (
        per_month.withColumn("rank_in_month", rank)
        .filter(F.col("rank_in_month") <= top)
        .select("month", "rank_in_month", "sku", "n_movements", "net_qty")
    )


TOP_MOVING_SKUS_SQL = """
WITH m AS (
  SELECT strftime(occurred_at, '%Y-%m') AS month, sku, COUNT(*) AS n_movements,
         CAST(SUM(quantity) AS BIGINT) AS net_qty
  FROM movements GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY n_movements DESC, sku) AS INT)
             AS rank_in_month FROM m)
SELECT month, rank_in_month, sku, n_movements, net_qty FROM r WHERE rank_in_month <= 10
"""


def movement_mix_by_sku(movements: DataFrame) -> DataFrame:
    """Per SKU, row counts and summed quantities of each movement type."""
    aggs = []
    for kind in ("IN", "OUT", "ADJUST"):
        hit = F.col("movement_type") == kind
        aggs.append(F.count_if(hit).alias(f"n_{kind.lower()}"))
    for kind in ("IN", "OUT", "ADJUST"):
        hit = F.col("movement_type") == kind
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("quantity"))), F.lit(0)).cast("bigint").alias(f"qty_{kind.lower()}"))
    return movements.groupBy("sku").agg(*aggs)


MOVEMENT_MIX_BY_SKU_SQL = """
SELECT sku,
  COUNT(*) FILTER (WHERE movement_type = 'IN') AS n_in,
  COUNT(*) FILTER (WHERE movement_type = 'OUT') AS n_out,
  COUNT(*) FILTER (WHERE movement_type = 'ADJUST') AS n_adjust,
  CAST(COALESCE(SUM(quantity) FILTER (WHERE movement_type = 'IN'), 0) AS BIGINT) AS qty_in,
  CAST(COALESCE(SUM(quantity) FILTER (WHERE movement_type = 'OUT'), 0) AS BIGINT) AS qty_out,
  CAST(COALESCE(SUM(quantity) FILTER (WHERE movement_type = 'ADJUST'), 0) AS BIGINT) AS qty_adjust
FROM movements GROUP BY sku
"""


def daily_net_flow(movements: DataFrame) -> DataFrame:
    """Per SKU and day of occurrence: counts and in, out, adjust and net quantities."""

    def typed_sum(kind: str):
        return F.coalesce(F.sum(F.when(F.col("movement_type") == kind, F.col("quantity"))), F.lit(0)).cast("bigint")

    return movements.groupBy("sku", F.to_date("occurred_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_movements"),
        typed_sum("IN").alias("in_qty"),
        typed_sum("OUT").alias("out_qty"),
        typed_sum("ADJUST").alias("adjust_qty"),
        F.sum("quantity").cast("bigint").alias("net_qty"),
    )


DAILY_NET_FLOW_SQL = """
SELECT sku, CAST(occurred_at AS DATE) AS day, COUNT(*) AS n_movements,
  CAST(COALESCE(SUM(quantity) FILTER (WHERE movement_type = 'IN'), 0) AS BIGINT) AS in_qty,
  CAST(COALESCE(SUM(quantity) FILTER (WHERE movement_type = 'OUT'), 0) AS BIGINT) AS out_qty,
  CAST(COALESCE(SUM(quantity) FILTER (WHERE movement_type = 'ADJUST'), 0) AS BIGINT) AS adjust_qty,
  CAST(SUM(quantity) AS BIGINT) AS net_qty
FROM movements GROUP BY 1, 2
"""

# Default instant for the point-in-time stock report.
STOCK_AS_OF = datetime(2024, 7, 1)


def stock_as_of(movements: DataFrame, as_of: datetime = STOCK_AS_OF) -> DataFrame:
    """Stock per SKU at ``as_of``, by occurrence time and by ledger insertion time."""
    at = ntz_literal(as_of)
    by_occurrence = F.col("occurred_at") <= at
    as_recorded = F.coalesce(F.col("inserted_at") <= at, F.lit(False))
    return (
        movements.filter(by_occurrence | as_recorded)
        .groupBy("sku")
        .agg(
            F.coalesce(F.sum(F.when(by_occurrence, F.col("quantity"))), F.lit(0)).cast("bigint").alias("stock_by_occurrence"),
            F.coalesce(F.sum(F.when(as_recorded, F.col("quantity"))), F.lit(0)).cast("bigint").alias("stock_as_recorded"),
        )
    )


STOCK_AS_OF_SQL = """
SELECT sku,
  CAST(COALESCE(SUM(quantity) FILTER (WHERE occurred_at <= TIMESTAMP '2024-07-01 00:00:00'), 0) AS BIGINT)
    AS stock_by_occurrence,
  CAST(COALESCE(SUM(quantity) FILTER (WHERE inserted_at <= TIMESTAMP '2024-07-01 00:00:00'), 0) AS BIGINT)
    AS stock_as_recorded
FROM movements
WHERE occurred_at <= TIMESTAMP '2024-07-01 00:00:00' OR inserted_at <= TIMESTAMP '2024-07-01 00:00:00'
GROUP BY sku
"""


def monthly_closing_stock(movements: DataFrame) -> DataFrame:
    """Net change and closing stock per SKU for every month from its first to the ledger's last.

    Months are first reduced to one row per (SKU, month). A month without movements
    repeats the closing stock of the one before it, so each row is expanded up to the
    SKU's next month; no task ever holds more than one SKU's month list.
    """
    dated = movements.filter(F.col("occurred_at").isNotNull())
    monthly = dated.groupBy("sku", month_start("occurred_at").alias("m")).agg(F.sum("quantity").cast("bigint").alias("net"))
    last = F.lit(movements.agg(F.max("occurred_at").cast("date").alias("last")).collect()[0]["last"]).cast("date")
    months = Window.partitionBy("sku").orderBy("m")
    closing = monthly.select(
        "sku",
        "m",
        "net",
        F.sum("net").over(months.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("closing_stock"),
        F.coalesce(F.add_months(F.lead("m").over(months), -1), F.trunc(last, "month")).alias("until"),
    )
    filled = closing.select("*", F.explode(F.sequence("m", "until", F.expr("INTERVAL 1 MONTH"))).alias("at"))
    return filled.select(
        "sku",
        month_label("at").alias("month"),
        F.when(F.col("at") == F.col("m"), F.col("net")).otherwise(0).cast("bigint").alias("net_change"),
        "closing_stock",
    )


MONTHLY_CLOSING_STOCK_SQL = """
WITH monthly AS (
  SELECT sku, CAST(date_trunc('month', occurred_at) AS DATE) AS m, CAST(SUM(quantity) AS BIGINT) AS net_change
  FROM movements GROUP BY 1, 2),
bounds AS (SELECT sku, MIN(m) AS first FROM monthly GROUP BY sku),
last AS (SELECT MAX(m) AS last FROM monthly),
cal AS (
  SELECT b.sku, CAST(g.m AS DATE) AS m
  FROM bounds b, last l, LATERAL (SELECT unnest(generate_series(b.first, l.last, INTERVAL 1 MONTH)) AS m) g),
filled AS (
  SELECT c.sku, c.m, COALESCE(monthly.net_change, 0) AS net_change
  FROM cal c LEFT JOIN monthly ON monthly.sku = c.sku AND monthly.m = c.m)
SELECT sku, strftime(m, '%Y-%m') AS month, CAST(net_change AS BIGINT) AS net_change,
       CAST(SUM(net_change) OVER (PARTITION BY sku ORDER BY m) AS BIGINT) AS closing_stock
FROM filled
"""


def movements_before_publication(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Ledger rows that happened before their product's publication time."""
    return (
        movements.join(products.select("sku", "published_at"), "sku")
        .filter(F.col("occurred_at") < F.col("published_at"))
        .select("movement_id", "sku", "movement_type", "quantity", "reason", "occurred_at", "inserted_at", "published_at")
    )


MOVEMENTS_BEFORE_PUBLICATION_SQL = """
SELECT m.movement_id, m.sku, m.movement_type, m.quantity, m.reason, m.occurred_at, m.inserted_at, p.published_at
FROM movements m JOIN products p ON p.sku = m.sku WHERE m.occurred_at < p.published_at
"""


def approx_active_skus_by_month(movements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct SKUs per month (relative error ``rsd``)."""
    return movements.groupBy(month_start("occurred_at").alias("m")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("sku", rsd).cast("bigint").alias("approx_skus")
    ).select(month_label("m").alias("month"), "n_rows", "approx_skus")


def approx_quantity_percentiles(movements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact rows and approximate p50, p90, p99 of quantity per movement type."""
    pct = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return movements.groupBy("movement_type").agg(F.count(F.lit(1)).alias("n_rows"), pct.alias("p")).select(
        "movement_type",
        "n_rows",
        F.col("p")[0].cast("int").alias("p50"),
        F.col("p")[1].cast("int").alias("p90"),
        F.col("p")[2].cast("int").alias("p99"),
    )


def duplicate_movement_conflicts(movements: DataFrame, movement_feed: DataFrame) -> DataFrame:
    """Movement ids recorded more than once with differing content, per source.

    Two aggregation levels: rows collapse first to one per (id, content), then
    to one per id, so repeats never reach the shuffle twice.
    """
    content = ["sku", "movement_type", "quantity", "reason", "occurred_at"]

    def one(df: DataFrame, source: str) -> DataFrame:
        versions = (
            df.filter(F.col("movement_id").isNotNull())
            .groupBy("movement_id", *content)
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return (
            versions.groupBy("movement_id")
            .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_versions") >= 2)
            .select(F.lit(source).alias("source"), "movement_id", "n_rows", "n_versions")
        )

    return one(movements, "movements").unionByName(one(movement_feed, "movement_feed"))


DUPLICATE_MOVEMENT_CONFLICTS_SQL = """
WITH v AS (
  SELECT 'movements' AS source, movement_id, sku, movement_type, CAST(quantity AS VARCHAR) AS quantity, reason,
         CAST(occurred_at AS VARCHAR) AS occurred_at, COUNT(*) AS n
  FROM movements WHERE movement_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'movement_feed', movement_id, sku, movement_type, quantity, reason, occurred_at, COUNT(*)
  FROM movement_feed WHERE movement_id IS NOT NULL GROUP BY ALL)
SELECT source, movement_id, CAST(SUM(n) AS BIGINT) AS n_rows, COUNT(*) AS n_versions
FROM v GROUP BY source, movement_id HAVING COUNT(*) >= 2
"""
