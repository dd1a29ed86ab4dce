"""Where stock control pays: products classed by outbound units, and the age of stock on hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import written_once

WIDE = "decimal(38,0)"


def abc_classes(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Every catalogue product with its place and class by outbound units.

    Products are sorted over many tasks; each task's count and sum, one row a
    task, say where its own numbering and running total begin. A product is A
    while those before it ship less than 80 % of all units, B up to 95 %, else C.
    """
    shipped = movements.filter((F.col("movement_type") == "OUT") & (F.col("quantity") < 0))
    units = shipped.groupBy("sku").agg(F.sum(-F.col("quantity").cast("bigint")).alias("outbound_units"))
    every = products.select("sku").distinct().join(units, "sku", "left").fillna(0, ["outbound_units"])
    ordered = every.repartitionByRange(F.desc("outbound_units"), "sku").withColumn("part", F.spark_partition_id())
    ordered = written_once(ordered, "outbound_units")
    whole = Window.orderBy("part")
    earlier = whole.rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("outbound_units").alias("units"))
    starts = parts.select(
        "part",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("units_before"),
        F.sum("units").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy(F.desc("outbound_units"), "sku")
    running = F.sum("outbound_units").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = ordered.join(starts, "part").select(
        "sku",
        "outbound_units",
        (F.col("n_before") + F.row_number().over(inside)).cast("bigint").alias("position"),
        (F.col("units_before") + running).alias("until"),
        "total",
    )
    before = (F.col("until") - F.col("outbound_units")).cast(WIDE)
    total = F.col("total").cast(WIDE)
    return placed.select(
        "sku",
        "outbound_units",
        "position",
        F.when(F.col("total") == 0, 0.0).otherwise(F.col("until") / F.col("total")).alias("cumulative_share"),
        F.when(F.col("outbound_units") == 0, "C")
        .when(before * 100 < total * 80, "A")
        .when(before * 100 < total * 95, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


ABC_CLASSES_SQL = """
WITH units AS (
  SELECT p.sku, CAST(COALESCE(SUM(-m.quantity), 0) AS BIGINT) AS outbound_units
  FROM (SELECT DISTINCT sku FROM products) p
  LEFT JOIN movements m ON m.sku = p.sku AND m.movement_type = 'OUT' AND m.quantity < 0 GROUP BY p.sku),
placed AS (
  SELECT *, ROW_NUMBER() OVER w AS position, SUM(outbound_units) OVER w AS until, SUM(outbound_units) OVER () AS total
  FROM units WINDOW w AS (ORDER BY outbound_units DESC, sku))
SELECT sku, outbound_units, position,
  CASE WHEN total = 0 THEN 0.0 ELSE CAST(until AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
  CASE WHEN outbound_units = 0 THEN 'C' WHEN (until - outbound_units) * 100 < total * 80 THEN 'A'
       WHEN (until - outbound_units) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM placed
"""


def stock_age(movements: DataFrame) -> DataFrame:
    """Age of every product's stock on hand, the oldest units leaving first.

    The stock is what was received last. Days are summed up first, so that a
    product's history is one row a day however often it moves; only the one day
    whose receipts are partly gone is looked at receipt by receipt.
    """
    day = F.to_date("occurred_at")
    last = movements.agg(F.max("occurred_at").alias("last")).collect()[0]["last"]
    if last is None:
        last = "1970-01-01 00:00:00"
    age = F.timestamp_diff("MICROSECOND", F.col("occurred_at"), F.lit(str(last)).cast("timestamp_ntz")).cast(WIDE)
    received = F.when(F.col("quantity") > 0, F.col("quantity").cast("bigint")).otherwise(0)
    rows = movements.select("sku", "occurred_at", "quantity", day.alias("day"), received.alias("units"), age.alias("age"))
    daily = rows.groupBy("sku", "day").agg(
        F.sum("quantity").alias("net"),
        F.sum("units").alias("units"),
        F.sum((F.col("units") * F.col("age")).cast(WIDE)).alias("unit_ages"),
        F.min(F.when(F.col("units") > 0, F.col("occurred_at"))).alias("oldest"),
    )
    per_sku = Window.partitionBy("sku")
    later = per_sku.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    held = daily.select(
        "*", F.sum("net").over(per_sku).alias("stock"), F.coalesce(F.sum("units").over(later), F.lit(0)).alias("newer")
    ).filter((F.col("units") > 0) & (F.col("newer") < F.col("stock")))
    held = written_once(held, "stock_days")
    left = F.col("stock") - F.col("newer")
    full = held.filter(left >= F.col("units")).select("sku", "stock", "oldest", "unit_ages")

    split = held.filter(left < F.col("units")).select("sku", "day", "stock", "newer")
    receipts = rows.filter("units > 0").join(split, ["sku", "day"])
    receipts = receipts.groupBy("sku", "stock", "newer", "occurred_at", "age").agg(F.sum("units").alias("units"))
    after = Window.partitionBy("sku").orderBy(F.desc("occurred_at")).rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("stock") - F.col("newer") - F.coalesce(F.sum("units").over(after), F.lit(0))
    partly = receipts.withColumn("room", room).filter("room > 0")
    partly = partly.select(
        "sku", "stock", F.col("occurred_at").alias("oldest"), (F.least("room", "units") * F.col("age")).cast(WIDE).alias("unit_ages")
    )
    mean = F.sum("unit_ages").cast("double") / F.max("stock") / F.lit(86_400_000_000.0)
    return (
        full.unionByName(partly)
        .groupBy("sku")
        .agg(
            F.max("stock").cast("bigint").alias("current_stock"),
            F.min("oldest").alias("oldest_received_at"),
            mean.alias("mean_age_days"),
        )
    )


STOCK_AGE_SQL = """
WITH stock AS (SELECT sku, SUM(quantity) AS s FROM movements GROUP BY sku HAVING SUM(quantity) > 0),
receipts AS (
  SELECT sku, occurred_at, SUM(quantity) AS units, SUM(SUM(quantity)) OVER (PARTITION BY sku ORDER BY occurred_at DESC) AS upto
  FROM movements WHERE quantity > 0 GROUP BY sku, occurred_at),
held AS (
  SELECT sku, s, occurred_at, LEAST(units, s - (upto - units)) AS units
  FROM receipts JOIN stock USING (sku) WHERE upto - units < s),
last AS (SELECT MAX(occurred_at) AS t FROM movements)
SELECT sku, CAST(s AS BIGINT) AS current_stock, MIN(occurred_at) AS oldest_received_at,
  SUM(CAST(units AS DOUBLE) * date_diff('microsecond', occurred_at, t)) / s / 86400000000.0 AS mean_age_days
FROM held, last GROUP BY sku, s
"""
