"""Versioned (type 2) history of the catalogue as files are applied in landing order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.rows import null_safe_differs
from larder.operators.route import accepted_catalogue_rows
from larder.operators.tables import CONTRACT_COLUMNS, catalogue_winners
from larder.operators.validate import align_to_storage


def file_winners(catalogue_feed: DataFrame) -> DataFrame:
    """Per (file, SKU), the row an upsert of that file applies."""
    accepted = align_to_storage(accepted_catalogue_rows(catalogue_feed))
    winners = catalogue_winners(accepted, ("feed_file", "sku"))
    landed = accepted.groupBy("feed_file").agg(F.max("landed_at").alias("landed_at"))
    return winners.join(landed, "feed_file")


def catalogue_change_history(products: DataFrame, catalogue_feed: DataFrame) -> DataFrame:
    """One row per catalogue version with valid_from, valid_to and is_current.

    Every stored product opens a version at its inserted_at. Each file's
    winning row opens a new version at the file's landing time when it differs
    from the current one (null equals null). Files landing at the same instant
    collapse to the one latest in name order. The windows run per SKU over its
    states, at most one per file, so no task holds more than one SKU's history.
    """
    winners = file_winners(catalogue_feed)
    per_instant = (
        winners.groupBy("sku", "landed_at")
        .agg(F.max(F.struct("feed_file", *CONTRACT_COLUMNS)).alias("w"))
        .select("sku", F.col("landed_at").alias("valid_from"), F.lit(1).alias("_src"), *[F.col(f"w.{c}").alias(c) for c in CONTRACT_COLUMNS])
    )
    stored = products.select(
        "sku", F.col("inserted_at").alias("valid_from"), F.lit(0).alias("_src"), *CONTRACT_COLUMNS
    )
    states = stored.unionByName(per_instant)
    order = Window.partitionBy("sku").orderBy("_src", "valid_from")
    prev = [F.lag(c).over(order) for c in CONTRACT_COLUMNS]
    first = F.row_number().over(order) == 1
    changed = states.withColumn(
        "_open", first | null_safe_differs([F.col(c) for c in CONTRACT_COLUMNS], prev)
    ).filter("_open")
    versions = Window.partitionBy("sku").orderBy("_src", "valid_from")
    return changed.withColumn("valid_to", F.lead("valid_from").over(versions)).select(
        "sku",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "label",
        "category",
        "unit",
        "min_stock",
        "supplier_id",
        "published_at",
    )
