"""Helpers the training-data operators share: written tables, gapless numbering, components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.session import fresh_dir


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Used where a result feeds several later steps: its lineage ends at files every
    executor can read, so a lost executor costs no recomputation.
    """
    path = fresh_dir(df.sparkSession, f"llm-{label}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the next like it that no column of ``df`` has (case doesn't tell names apart)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_within(df: DataFrame, group: list[str], chunk: Column, order: list[str], name: str, amount: Column | None = None) -> DataFrame:
    """Add ``name``: each row's gapless position from 0 within its ``group``.

    With ``amount``, a number of each row, it is the sum over the rows before it instead.
    ``chunk`` splits a group, which may hold a large share of all rows, into many small
    parts that are numbered on their own; one sum per part gives where it begins.
    Neither the group's columns nor ``chunk`` may be null.
    """
    part, start, total = (free_name(df, n) for n in ("_chunk", "_start", "_n"))
    keys = [*group, part]
    rows = df.withColumn(part, chunk)
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys).agg(F.sum(F.lit(1) if amount is None else amount).alias(total))
    starts = counts.select(*keys, F.coalesce(F.sum(total).over(before), F.lit(0)).alias(start))
    inside = Window.partitionBy(*keys).orderBy(*order)
    if amount is None:
        at = F.row_number().over(inside) - 1
    else:
        at = F.coalesce(F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The join and the numbering need the same partitioning, so wide rows are shuffled once.
    return rows.join(starts, keys).select(*df.columns, (F.col(start) + at).cast("long").alias(name))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b): rows (node, root).

    ``root`` is the component's smallest node. Alternating star contraction: each step
    links every node's neighbours to the smallest among them, until nothing changes, so
    long chains need only logarithmically many steps. Every step is a join and a minimum
    per node; its edges are written out before the next one.
    """
    stars = materialise(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "edges",
    )
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where(F.col("a") != F.col("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        stars = materialise(
            small.select("b", "m")
            .unionByName(small.select(F.col("a").alias("b"), "m"))
            .where(F.col("b") != F.col("m"))
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct(),
            "edges",
        )
