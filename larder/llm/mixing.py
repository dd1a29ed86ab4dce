"""Mix documents of several sources to target weights and deal the mixture out to shards."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, gcd

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.shared import free_name, materialise, number_within

#: Words whose copies are dealt out together.
BLOCK_WORDS = 4096
#: Blocks are enlarged beyond so many, as numpy draws from fewer than a billion.
MOST_BLOCKS = 500_000_000
WEIGHTS = (1.0, 2.0, 3.0)
#: What ``mix_sources`` adds to the documents.
ADDED = ("size", "source_size", "target", "draws")
DRAWS = "array<struct<copy:int,words:bigint,shard:int>>"


def words_in(text: Column) -> Column:
    """How many words ASCII white space separates in ``text``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Targets that add up to all sizes: by weight, but none above ``most`` times its size.

    What a full source can't take is shared by weight among the others, until none is above.
    """
    targets = [0.0] * len(sizes)
    open_, left = [i for i, size in enumerate(sizes) if size], float(sum(sizes))
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * each > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * each
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def split_quotas(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source every shard gets, as (shards, sources).

    A tree halves the shards again and again. At each node the blocks of the left half are a
    draw without replacement from all blocks there, so its split over the sources follows the
    multivariate hypergeometric law. Quotas are kept exactly, shards differ by one block at most,
    and every node draws from a generator of its own, so the result depends on the seed alone.
    """
    total = sum(blocks)
    ends = [total * i // shards for i in range(shards + 1)]
    out = np.zeros((shards, len(blocks)), np.int64)
    open_ = [(0, shards, np.array(blocks, np.int64))]
    while open_:
        first, end, here = open_.pop()
        if end - first == 1:
            out[first] = here
            continue
        middle = (first + end) // 2
        draw = np.random.Generator(np.random.PCG64([seed, first, end]))
        left = draw.multivariate_hypergeometric(here, ends[middle] - ends[first], method="marginals")
        open_ += [(first, middle, left), (middle, end, here - left)]
    return out


def mix_sources(
    docs: DataFrame,
    size: Column,
    shards: int,
    source: str = "source",
    key: Sequence[str] = ("doc_id",),
    weights: Sequence[float] = WEIGHTS,
    most: float = 3.0,
    seed: int = 7,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add to every document what a mixture as large as all documents takes of it.

    Sources, in code point order and null last, weigh ``weights`` in turn, and none gives more
    than ``most`` times its own words (see ``share_out``). New columns, which replace any of
    the same name: ``size`` (words), ``source_size``, ``target`` (both of its source) and
    ``draws``, an array of (copy, words, shard) with one entry for each copy in the mixture.

    A source's documents stand in an order drawn by hash, end to end and as often as needed; the
    mixture takes the words before its target, rounded. So each document comes whole and about
    equally often, but for one per source whose last copy is cut to ``words``. The words are cut
    into blocks; a copy belongs to the block it begins in. ``split_quotas`` says how many blocks each shard
    gets, and a permutation of the source's blocks which ones.

    Documents without words are never drawn. Rows that repeat a key are documents of their own.
    Each source sends a few numbers to the driver. ``docs`` is read several times,
    so pass a written table, and shuffled once, so keep texts out of it unless they are to be written.
    """
    if shards < 1 or most < 1 or min(weights, default=0) <= 0:
        raise ValueError("there must be a shard, positive weights, and room for every document")
    group, order, place, facts = (free_name(docs, n) for n in ("_source", "_order", "_start", "_facts"))
    kept = [c for c in docs.columns if c not in ADDED]
    hashed = F.xxhash64(*key, size, F.lit(seed))
    rows = docs.withColumns(
        {"size": F.coalesce(size, F.lit(0)).cast("long"), order: hashed, group: F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))}
    ).select(*kept, "size", order, group)
    sizes = {r[0]: r[1] for r in rows.groupBy(group).agg(F.sum("size")).collect()}
    if not sizes:
        return rows.select(*kept, "size", *[F.lit(None).cast(t).alias(n) for n, t in zip(ADDED[1:], ("long", "double", DRAWS), strict=True)])
    names = sorted(sizes, key=lambda name: (not name, name))
    words = [sizes[name] for name in names]
    targets = share_out(words, [weights[i % len(weights)] for i in range(len(names))], most)
    goals = [min(round(t), int(most * w)) for t, w in zip(targets, words, strict=True)]
    block = max(block_words, ceil(sum(goals) / MOST_BLOCKS))
    blocks = [ceil(goal / block) for goal in goals]
    ends = split_quotas(blocks, shards, seed).cumsum(axis=0)
    draw = np.random.Generator(np.random.PCG64(seed))
    plans = []
    for i, name in enumerate(names):
        n = max(1, blocks[i])
        stride = next(s for s in range(int(draw.integers(n)) + 1, 3 * n + 3) if gcd(s, n) == 1)
        plans.append((name, (words[i], targets[i], goals[i], n, stride, int(draw.integers(n)), ends[:, i].tolist())))
    schema = f"`{group}` string, `{facts}` struct<size:long, target:double, goal:long, blocks:long, stride:long, shift:long, ends:array<long>>"
    sources = materialise(docs.sparkSession.createDataFrame(plans, schema).coalesce(1), "sources")
    fact = F.col(facts)

    chunk = F.shiftrightunsigned(order, 52)
    placed = number_within(rows, [group], chunk, [order, *key, "size"], place, F.col("size"))

    def copy(n: Column) -> Column:
        begins = n * fact["size"] + F.col(place)
        at = F.pmod(F.floor(begins / block) * fact["stride"] + fact["shift"], fact["blocks"])
        return F.struct(
            n.cast("int").alias("copy"),
            F.greatest(F.least("size", fact["goal"] - begins), F.lit(0)).cast("long").alias("words"),
            F.size(F.filter(fact["ends"], lambda end: end <= at)).alias("shard"),
        )

    copies = F.transform(F.sequence(F.lit(0), F.lit(ceil(most) - 1)), copy)
    draws = F.filter(copies, lambda c: c["words"] > 0)
    return placed.join(sources, group).select(
        *kept, "size", fact["size"].alias("source_size"), fact["target"].alias("target"), draws.alias("draws")
    )


def write_mixture(mixed: DataFrame, path: str, text: str = "text", seed: int = 7, files: int = 16) -> None:
    """Write the copies that ``mixed`` draws as Parquet, one folder per shard, each shuffled.

    ``mixed`` comes from ``mix_sources`` over documents with their texts; ``path`` must be new.
    A shard has up to ``files`` files, and every row stands at a random place in one of them.
    A copy that is cut keeps its first words. Columns named shard or copy are replaced.
    """
    first = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)")), 1, F.col("_draw.words").cast("int")), "")
    rows = mixed.drop("shard", "copy").withColumn("_draw", F.explode("draws"))
    cut = F.when(F.col("_draw.words") < F.col("size"), first).otherwise(F.col(text))
    rows = rows.withColumns({text: cut, "shard": F.col("_draw.shard"), "copy": F.col("_draw.copy")})
    rows = rows.withColumn("_at", F.xxhash64(text, "copy", F.lit(seed))).drop("_draw", *ADDED)
    dealt = rows.repartition("shard", F.pmod("_at", F.lit(files))).sortWithinPartitions("shard", "_at")
    dealt.drop("_at").write.partitionBy("shard").parquet(path)
