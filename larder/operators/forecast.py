"""Reorder points from a per-product model of outbound demand.

Daily outbound demand (units shipped by OUT movements) is modelled per SKU
over the last ``history_days`` days of the ledger as a linear trend plus
noise, fitted by least squares. Days without movements count as zero demand;
they are accounted for in closed form, so only days with movements are ever
materialised. The fit needs only sums (n, Σx, Σy, Σxy, Σx², Σy²), which are a
partial aggregate: a product that holds a third of the ledger costs one row
per task before the shuffle.

suggested_min_stock = ceil(forecast demand over the lead time + z·σ·√lead_time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def demand_model(movements: DataFrame, history_days: int = 90) -> DataFrame:
    """Per SKU: mean daily demand, trend per day, residual deviation, over the window."""
    day = F.to_date("occurred_at")
    last = movements.agg(F.max(day).alias("last")).collect()[0]["last"]
    if last is None:
        return movements.sparkSession.createDataFrame(
            [], "sku string, days_observed int, mean_daily_demand double, demand_trend double, "
            "intercept double, demand_stddev double"
        )
    start = F.date_sub(F.lit(last), history_days - 1)
    n = float(history_days)
    daily = (
        movements.filter((F.col("movement_type") == "OUT") & (day >= start))
        .groupBy("sku", day.alias("day"))
        .agg((-F.sum("quantity")).cast("double").alias("y"))
        .withColumn("x", F.datediff("day", start).cast("double"))
    )
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    sums = daily.groupBy("sku").agg(
        F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy"), F.sum(F.col("x") * F.col("y")).alias("sxy")
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    mean = F.col("sy") / F.lit(n)
    intercept = mean - slope * F.lit(sx / n)
    # Residual sum of squares of the fitted line, from the sums alone.
    rss = (
        F.col("syy")
        - F.lit(2.0) * (F.col("_a") * F.col("sy") + F.col("_b") * F.col("sxy"))
        + F.col("_a") * F.col("_a") * F.lit(n)
        + F.lit(2.0) * F.col("_a") * F.col("_b") * F.lit(sx)
        + F.col("_b") * F.col("_b") * F.lit(sxx)
    )
    dof = max(history_days - 2, 1)
    return (
        sums.withColumns({"_b": slope, "_a": intercept})
        .withColumn("_rss", F.greatest(rss, F.lit(0.0)))
        .select(
            "sku",
            F.lit(history_days).alias("days_observed"),
            mean.alias("mean_daily_demand"),
            F.col("_b").alias("demand_trend"),
            F.col("_a").alias("intercept"),
            F.sqrt(F.col("_rss") / F.lit(float(dof))).alias("demand_stddev"),
        )
    )


def reorder_point_forecast(
    movements: DataFrame,
    products: DataFrame,
    history_days: int = 90,
    lead_time_days: int = 7,
    service_z: float = 1.645,
) -> DataFrame:
    """Per catalogue product with outbound history: forecast demand and a suggested threshold."""
    model = demand_model(movements, history_days)
    n, lead = float(history_days), float(lead_time_days)
    # Sum of future day indexes n .. n+lead-1.
    future_x = lead * n + lead * (lead - 1) / 2.0
    lead_demand = F.greatest(F.col("intercept") * F.lit(lead) + F.col("demand_trend") * F.lit(future_x), F.lit(0.0))
    safety = F.lit(service_z) * F.col("demand_stddev") * F.lit(lead**0.5)
    return model.join(products.select("sku", "min_stock"), "sku").select(
        "sku",
        "days_observed",
        "mean_daily_demand",
        "demand_trend",
        "demand_stddev",
        lead_demand.alias("lead_time_demand"),
        safety.alias("safety_stock"),
        F.ceil(lead_demand + safety).cast("int").alias("suggested_min_stock"),
        "min_stock",
    )
