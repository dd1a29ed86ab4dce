"""The periods a product spent in each stock status, from the ledger alone.

A running stock needs a product's movements in order, and one product may hold
a third of them. Its time is therefore cut into hours: hourly totals, at most one
row an hour and product, say with which stock an hour begins, each hour is then
followed on its own, and only the first and last stretch of an hour meet those of others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.analytics import stock_status
from larder.session import written_once


def stock_status_history(movements: DataFrame, products: DataFrame) -> DataFrame:
    """One row per longest stretch of time in which a product kept one stock status.

    ``lowest_stock`` is the lowest stock at any instant of the period, and ``ended_at`` the start of the
    next period, null for the last. Movements of one instant take effect together. Products
    without movements, and movements of products the catalogue lacks, have no periods.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    hour = F.timestamp_diff("HOUR", epoch, F.col("occurred_at"))
    instants = movements.groupBy("sku", hour.alias("hour"), "occurred_at").agg(F.sum("quantity").cast("bigint").alias("net"))
    instants = written_once(instants.join(products.select("sku", "min_stock"), "sku"), "instants")

    so_far = Window.partitionBy("sku").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("sku", "hour").agg(F.sum("net").alias("hour_net"))
    hours = hours.select("sku", "hour", F.sum("hour_net").over(so_far).alias("opening"))  # null: the product's first hour

    one_hour = Window.partitionBy("sku", "hour")
    in_order = one_hour.orderBy("occurred_at")
    stock = F.coalesce("opening", F.lit(0)) + F.sum("net").over(in_order)
    followed = instants.join(hours, ["sku", "hour"]).withColumns({"stock": stock, "first": F.col("opening").isNull() & (F.row_number().over(in_order) == 1)})
    followed = followed.withColumn("before", F.col("stock") - F.col("net"))
    followed = followed.withColumns({"status": stock_status("stock"), "changed": F.col("first") | (stock_status("stock") != stock_status("before"))})
    stretches = (
        followed.withColumn("number", F.count_if("changed").over(in_order))
        .groupBy("sku", "hour", "number")
        .agg(F.min("occurred_at").alias("started_at"), F.min("stock").alias("lowest"), F.min("status").alias("status"))
    )
    # Stretch 0 of an hour goes on from an earlier hour; the last one may go on in later hours.
    next_start = F.lead("started_at").over(one_hour.orderBy("number"))
    first_start = F.min(F.when(F.col("number") > 0, F.col("started_at"))).over(one_hour)
    stretches = written_once(stretches.withColumns({"ended_at": next_start, "first_start": first_start}), "stretches")
    closed = (F.col("number") > 0) & F.col("ended_at").isNotNull()
    inside = stretches.filter(closed).select("sku", "started_at", "ended_at", "status", "lowest")

    edges = stretches.filter(~closed)
    backwards = Window.partitionBy("sku").orderBy(F.desc("started_at")).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumn("ended_at", F.min("first_start").over(backwards))
    period = F.count_if(F.col("number") > 0).over(Window.partitionBy("sku").orderBy("started_at"))
    across = (
        edges.withColumn("period", period)
        .groupBy("sku", "period")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max(F.when(F.col("number") > 0, F.col("ended_at"))).alias("ended_at"),
            F.min("status").alias("status"),
            F.min("lowest").alias("lowest"),
        )
        .drop("period")
    )
    return inside.unionByName(across).select(
        "sku", "started_at", "ended_at", F.col("status").alias("stock_status"), F.col("lowest").alias("lowest_stock")
    )


STOCK_STATUS_HISTORY_SQL = """
WITH instants AS (
  SELECT m.sku, p.min_stock, m.occurred_at, SUM(SUM(m.quantity)) OVER (PARTITION BY m.sku ORDER BY m.occurred_at) AS stock
  FROM movements m JOIN products p ON p.sku = m.sku GROUP BY m.sku, p.min_stock, m.occurred_at),
judged AS (
  SELECT *, CASE WHEN stock = 0 THEN 'ALERT' WHEN stock < min_stock THEN 'WARNING' ELSE 'OK' END AS status FROM instants),
marked AS (
  SELECT *, CAST(status IS DISTINCT FROM LAG(status) OVER (PARTITION BY sku ORDER BY occurred_at) AS INT) AS opens FROM judged),
numbered AS (SELECT *, SUM(opens) OVER (PARTITION BY sku ORDER BY occurred_at) AS period FROM marked)
SELECT sku, MIN(occurred_at) AS started_at, LEAD(MIN(occurred_at)) OVER (PARTITION BY sku ORDER BY period) AS ended_at,
  MIN(status) AS stock_status, CAST(MIN(stock) AS BIGINT) AS lowest_stock
FROM numbered GROUP BY sku, period
"""
