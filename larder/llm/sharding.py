"""Assign rows to shards so that adding a shard moves only the rows it takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.shared import number_within

#: Jumps that nearly every key is done within; the rest goes on for as many as there are shards.
USUAL_JUMPS = 24


def shard_of(key: Column, shards: int) -> Column:
    """The key's shard, from 0, by jump consistent hashing.

    A key sits in shard 0 and jumps ahead: from shard b to floor((b + 1) / r), with r drawn
    evenly from (0, 1] by a hash of the key and b, until the next jump would leave the last
    shard. The jumps don't depend on ``shards``, so with one more shard a key either stays or
    jumps into the new one, and each shard gets an equal share. A null key is a key like others.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 11) + 1) / float(1 << 53)
        ahead = F.floor(F.least((at["next"] + 1) / draw, F.lit(float(shards)))).cast("long")
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), ahead.alias("next"))).otherwise(at)

    def jumps(start: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, jump)

    first = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    usual = jumps(first, min(shards, USUAL_JUMPS))
    if shards <= USUAL_JUMPS:
        return usual["shard"].cast("int")
    return F.when(usual["next"] >= shards, usual["shard"]).otherwise(jumps(usual, shards)["shard"]).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int, order: list[str] | None = None) -> DataFrame:
    """Add shard, slot and grown_shard to ``rows``.

    ``slot`` numbers a shard's rows from 0 without gaps, ``grown_shard`` is where the row
    would be with one more shard. Rows with equal keys share a shard and are numbered by
    ``order``. Only the key is read to count the rows, so keep wide columns out of ``rows``.
    """
    placed = rows.withColumns({"shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1)})
    return number_within(placed, ["shard"], F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(4096)), [key, *(order or [])], "slot")


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows that have a shard as Parquet, one folder for each shard; ``path`` must be new."""
    rows.repartition("shard", F.pmod(F.col("slot"), F.lit(64))).write.partitionBy("shard").parquet(path)
