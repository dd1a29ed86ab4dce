"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.shared import components, materialise

#: Fingerprints are cut into ``max_bits + SHARED`` blocks, so two within ``max_bits`` agree
#: on at least SHARED of them: about 38 bits, which unrelated fingerprints rarely share.
SHARED = 3
#: Blocks with more different fingerprints than this are linked through common neighbours.
PAIRED = 64


def fingerprint_of(text: str | None, words_per_shingle: int = 3) -> int:
    """The text's fingerprint as a signed 64-bit integer; 0 if it has no words.

    A bit is set if more than half of the shingles' hashes have it set. Words are what ASCII
    white space separates after lower-casing A-Z; shorter texts are one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)), strict=False))
    total = max(1, len(words) - words_per_shingle + 1)
    set_bits = np.zeros(64, np.int64)
    for begin in range(0, total, 1 << 16):
        size = min(1 << 16, total - begin)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, size)), np.uint64, size)
        set_bits += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """``fingerprint_of`` as a column (bigint)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words_per_shingle) for t in texts], dtype="int64")

    return of(text)


def _blocks(bits: int) -> list[int]:
    """Signed masks, each covering one way to choose SHARED of the blocks."""
    edges = np.linspace(0, 64, bits + SHARED + 1).astype(int)
    blocks = [sum(1 << i for i in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, SHARED)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between different fingerprints that connect all within ``max_bits``.

    Fingerprints meet on shared blocks and are then compared. A block that many near copies
    fill isn't paired off: there, fingerprints meet at the values half of ``max_bits`` away
    from them. All that meet at one value are within ``max_bits`` of each other, at most a
    few, and a link to the smallest connects them.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    keys = F.array(*[F.struct(F.lit(i).alias("way"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_blocks(max_bits))])
    keyed = prints.select("print", F.explode(keys).alias("key")).select("print", "key.way", "key.bits")
    sizes = keyed.groupBy("way", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = materialise(keyed.join(sizes, ["way", "bits"]), "blocks")
    few = met.where(F.col("n") <= PAIRED)
    pairs = (
        few.select("way", "bits", F.col("print").alias("a"))
        .join(few.select("way", "bits", F.col("print").alias("b")), ["way", "bits"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )
    flips = F.array(*[F.lit(_signed(m)).cast("long") for m in [0, *(1 << i for i in range(64))]])
    halfway = (
        met.where(F.col("n") > PAIRED)
        .select("print")
        .distinct()
        .select("print", F.explode(flips).alias("flip"))
        .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
        .agg(F.collect_set("print").alias("prints"))
        .where(F.size("prints") > 1)
        .select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
        .where("a < b")
    )
    return pairs.unionByName(halfway).distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (bigint) and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links. Null and empty texts have
    fingerprint 0 and are linked like any other. Repeated rows stay; a null doc_id is never
    the smallest unless its whole component has none. Other columns are ignored.
    """
    marked = materialise(docs.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("print")), "prints")
    nodes = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    roots = components(close_pairs(nodes.select("print"), max_bits)).select(F.col("node").alias("print"), "root")
    linked = nodes.join(roots, "print", "left").where("root is not null or n > 1")
    linked = linked.select("print", "first_id", F.coalesce("root", "print").alias("root"))
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = linked.join(firsts, "root").select("print", "component_id")
    return marked.join(classes, "print", "left").select(
        "doc_id", F.col("print").alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with the smallest doc_id of each group of near copies, with all columns.

    Of rows that repeat both doc_id and text, one stays. Documents without doc_id stay only if
    their whole group has none.
    """
    found = near_duplicates(docs, words_per_shingle, max_bits)
    first = materialise(found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct(), "firsts")
    # Equal keys in the join and the comparison, so that texts are shuffled once at most.
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    if first.where("doc_id is null").limit(1).count():
        kept = kept.unionByName(docs.where("doc_id is null").dropDuplicates(["text"]))
    return kept
