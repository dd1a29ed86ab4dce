"""Stock-outs and turnover from the ledger's daily closing stock.

A product's stock only changes on days with movements, so the daily series is
kept as one row per (product, movement day) with the number of days until the
product's next movement day (or the ledger's last day). Days without
movements are never materialised: their stock is the previous movement day's
closing stock, weighted by the gap. Windows run per product over its movement
days, so a product holding a third of the ledger still has at most one row
per calendar day after the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.rows import month_label


def daily_closing(movements: DataFrame) -> DataFrame:
    """(sku, day, net_qty, out_qty, closing_stock, days_held) per movement day.

    ``days_held`` counts the day itself and the following days without
    movements, up to the ledger's last day of occurrence.
    """
    day = F.to_date("occurred_at")
    daily = movements.groupBy("sku", day.alias("day")).agg(
        F.sum("quantity").cast("bigint").alias("net_qty"),
        F.coalesce(-F.sum(F.when(F.col("movement_type") == "OUT", F.col("quantity"))), F.lit(0)).cast("bigint").alias("out_qty"),
    )
    last = movements.agg(F.max(day).alias("last")).collect()[0]["last"]
    per_sku = Window.partitionBy("sku").orderBy("day")
    running = per_sku.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("day").over(per_sku), F.date_add(F.lit(last), 1))
    return daily.select(
        "sku",
        "day",
        "net_qty",
        "out_qty",
        F.sum("net_qty").over(running).alias("closing_stock"),
        F.datediff(until, "day").alias("days_held"),
    )


def stockout_days(movements: DataFrame) -> DataFrame:
    """Per product and month: days whose closing stock is at or below zero.

    Each stretch at or below zero is expanded into the months it touches, never
    into days, and counts the days it shares with each.
    """
    closing = daily_closing(movements).filter(F.col("closing_stock") <= 0)
    stretches = closing.select("sku", "day", F.date_add("day", F.col("days_held")).alias("until"))
    touched = F.sequence(F.trunc("day", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    shared = F.datediff(F.least("until", F.add_months("m", 1)), F.greatest("day", "m"))
    return (
        stretches.select("*", F.explode(touched).alias("m"))
        .groupBy("sku", "m")
        .agg(F.sum(shared).cast("bigint").alias("stockout_days"))
        .select("sku", month_label("m").alias("month"), "stockout_days")
    )


STOCKOUT_DAYS_SQL = """
WITH daily AS (
  SELECT sku, CAST(occurred_at AS DATE) AS day, CAST(SUM(quantity) AS BIGINT) AS net_qty
  FROM movements GROUP BY 1, 2),
bounds AS (SELECT sku, MIN(day) AS first FROM daily GROUP BY sku),
last AS (SELECT MAX(day) AS last FROM daily),
cal AS (
  SELECT b.sku, CAST(g.d AS DATE) AS day
  FROM bounds b, last l, LATERAL (SELECT unnest(generate_series(b.first, l.last, INTERVAL 1 DAY)) AS d) g),
filled AS (
  SELECT c.sku, c.day, SUM(COALESCE(daily.net_qty, 0)) OVER (PARTITION BY c.sku ORDER BY c.day) AS closing
  FROM cal c LEFT JOIN daily ON daily.sku = c.sku AND daily.day = c.day)
SELECT sku, strftime(day, '%Y-%m') AS month, COUNT(*) AS stockout_days
FROM filled WHERE closing <= 0 GROUP BY 1, 2
"""


def inventory_turnover(movements: DataFrame) -> DataFrame:
    """Per product: outbound units, average daily stock and their ratio.

    The period runs from the product's first movement day to the ledger's
    last day. Turnover is null when the average stock is not positive.
    """
    closing = daily_closing(movements)
    out = closing.groupBy("sku").agg(
        F.sum("out_qty").cast("bigint").alias("outbound_qty"),
        F.sum("days_held").cast("bigint").alias("days"),
        F.sum(F.col("closing_stock") * F.col("days_held")).cast("bigint").alias("_stock_days"),
    )
    average = F.col("_stock_days").cast("double") / F.col("days")
    return out.select(
        "sku",
        "days",
        "outbound_qty",
        average.alias("avg_daily_stock"),
        F.when(average > 0, F.col("outbound_qty") / average).alias("turnover"),
    )


INVENTORY_TURNOVER_SQL = """
WITH daily AS (
  SELECT sku, CAST(occurred_at AS DATE) AS day, CAST(SUM(quantity) AS BIGINT) AS net_qty,
         CAST(COALESCE(-SUM(quantity) FILTER (WHERE movement_type = 'OUT'), 0) AS BIGINT) AS out_qty
  FROM movements GROUP BY 1, 2),
bounds AS (SELECT sku, MIN(day) AS first FROM daily GROUP BY sku),
last AS (SELECT MAX(day) AS last FROM daily),
cal AS (
  SELECT b.sku, CAST(g.d AS DATE) AS day
  FROM bounds b, last l, LATERAL (SELECT unnest(generate_series(b.first, l.last, INTERVAL 1 DAY)) AS d) g),
filled AS (
  SELECT c.sku, COALESCE(daily.out_qty, 0) AS out_qty,
         SUM(COALESCE(daily.net_qty, 0)) OVER (PARTITION BY c.sku ORDER BY c.day) AS closing
  FROM cal c LEFT JOIN daily ON daily.sku = c.sku AND daily.day = c.day),
agg AS (SELECT sku, COUNT(*) AS days, CAST(SUM(out_qty) AS BIGINT) AS outbound_qty,
               CAST(SUM(closing) AS DOUBLE) / COUNT(*) AS avg_daily_stock FROM filled GROUP BY sku)
SELECT sku, days, outbound_qty, avg_daily_stock,
       CASE WHEN avg_daily_stock > 0 THEN outbound_qty / avg_daily_stock END AS turnover
FROM agg
"""
