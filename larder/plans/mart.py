"""The reporting mart: versions of every product, and every movement tied to the version in force when it happened.

Each build writes new tables, tests them as written, and is published only if all tests pass, so
readers keep the previous mart until then.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.plans.jobs import Warehouse
from larder.schemas import MOVEMENTS
from larder.sources.storage import APPEND, TableStore, read_run

VERSIONS, FACTS, PUBLISHED = "product_versions", "movement_facts", "published"
VERSION_COLUMNS = ["category", "unit", "min_stock", "supplier_id"]
FACT_SCHEMA = (
    "movement_id string, sku string, movement_type string, quantity int, occurred_at timestamp_ntz, "
    "version_from timestamp_ntz, category string, unit string, min_stock int, supplier_id string"
)
VERSION_SCHEMA = (
    "sku string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, label string, category string, "
    "unit string, min_stock int, supplier_id string, published_at timestamp_ntz"
)


def movement_facts(ledger: DataFrame, versions: DataFrame) -> DataFrame:
    """Every ledger row, repeats kept, with the values of its product's version in force when it happened.

    That is the version that ended first after the movement; a product's first version also covers what
    happened before it. Versions are turned into spans that don't overlap, so the join, on the product and the span, gives one row per
    movement. Movements of unknown products stay, without a version.
    """
    by_end = Window.partitionBy("sku").orderBy(F.col("valid_to").asc_nulls_last(), "valid_from")
    spans = versions.select(
        F.col("sku").alias("_sku"),
        F.lag("valid_to").over(by_end).alias("_after"),
        F.row_number().over(by_end).alias("_place"),
        F.col("valid_to").alias("_until"),
        F.col("valid_from").alias("version_from"),
        *VERSION_COLUMNS,
    ).filter((F.col("_place") == 1) | F.col("_after").isNotNull())
    when = F.col("occurred_at")
    began = (F.col("_place") == 1) | (when >= F.col("_after"))
    in_force = (F.col("sku") == F.col("_sku")) & began & (F.col("_until").isNull() | (when < F.col("_until")))
    facts = ledger.select("movement_id", "sku", "movement_type", "quantity", "occurred_at")
    return facts.join(spans, in_force, "left").drop("_sku", "_after", "_place", "_until")


def failed_tests(versions: DataFrame, facts: DataFrame, ledger: DataFrame) -> dict[str, int]:
    """The mart's tests that fail, each with how many rows or units are wrong."""
    repeated = versions.groupBy("sku", "valid_from").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").count()
    missing = F.greatest(*[F.col(c).isNull().cast("int") for c in ("sku", "category", "unit", "min_stock")])  # a stored product may lack its first time
    lacking = versions.agg(F.coalesce(F.sum(missing), F.lit(0))).first()[0]
    key = (F.col("sku") == F.col("_sku")) & (F.col("version_from") == F.col("valid_from"))
    referenced = facts.filter(F.col("version_from").isNotNull()).select("sku", "version_from").distinct()
    dangling = referenced.join(versions.select(F.col("sku").alias("_sku"), "valid_from"), key, "left_anti").count()
    size = [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")]
    ours, theirs = facts.agg(*size).first(), ledger.agg(*size).first()
    found = {
        "repeated versions": repeated,
        "versions without a required value": lacking,
        "references to no version": dangling,
        "rows more or less than the ledger's": abs(ours["rows"] - theirs["rows"]),
        "units more or less than the ledger's": abs(ours["units"] - theirs["units"]),
    }
    return {name: n for name, n in found.items() if n}


@dataclass
class Mart:
    versions: DataFrame
    facts: DataFrame
    failed: dict[str, int]  # tests that the newest build failed; the tables are then those of the build before


def _store(wh: Warehouse) -> TableStore:
    schemas = {VERSIONS: VERSION_SCHEMA, FACTS: FACT_SCHEMA, PUBLISHED: "build string"}
    return TableStore(wh.spark, f"{wh.root}/mart", {}, schemas)


def read_mart(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Versions and facts of the newest published build (both empty before the first)."""
    store = _store(wh)
    newest = store.runs(PUBLISHED)[-1:]
    tables = [store.rows_of(t, [r for r in store.runs(t) if newest and r.key == newest[0].key]) for t in (VERSIONS, FACTS)]
    return tables[0], tables[1]


def build_mart(wh: Warehouse, versions: DataFrame) -> Mart:
    """Build the mart from the ledger and the catalogue's ``versions``, and publish it if it passes its tests."""
    store, build = _store(wh), f"build/{uuid.uuid4().hex}"
    store.write(versions, VERSIONS, APPEND, build)
    written = read_run(store, VERSIONS, build)
    ledger = wh.booked()
    store.write(movement_facts(ledger.withColumn("quantity", F.col("quantity").cast(MOVEMENTS["quantity"].dataType)), written), FACTS, APPEND, build)
    failed = failed_tests(written, read_run(store, FACTS, build), ledger)
    if not failed:
        store.append(wh.spark.createDataFrame([(build,)], "build string"), PUBLISHED, build)
    return Mart(*read_mart(wh), failed)
