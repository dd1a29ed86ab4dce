"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.shared import materialise
from larder.session import fresh_dir

#: Queries answered in one pass over the vectors.
QUERY_BLOCK = 4096
#: Vectors in a bucket; those of one bucket have nearly the same length.
BUCKET = 2048
#: The longest vectors, compared first so that every query starts with a high threshold.
SEEDS = 1024
#: Coordinates compared before a product is computed, and the cosine from which that pays.
FOCUS, STEEP = 3, 0.6
#: Doubles hold whole numbers exactly up to here.
EXACT = float(1 << 53)


def matrix(vectors: list, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    width = max([width, *map(len, vectors)])
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; beyond 64 bits they stop at the largest long."""
    if not vectors.size or np.abs(vectors).max() * np.abs(query).max(initial=0) * vectors.shape[1] < EXACT:
        return (vectors @ query).astype(np.int64)
    whole = vectors.astype(object) @ np.array([int(x) for x in query], dtype=object)
    return np.array([max(-(1 << 63), min((1 << 63) - 1, int(x))) for x in np.atleast_1d(whole)], np.int64)


class Bucket:
    """Vectors of similar length, with their directions sorted by each coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors**2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.longest = float(self.lengths[0])
        self.directions = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.columns: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def column(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        if at not in self.columns:
            order = np.argsort(self.directions[:, at], kind="stable")
            self.columns[at] = order, self.directions[order, at]
        return self.columns[at]

    def candidates(self, query: np.ndarray, length: float, threshold: float) -> np.ndarray | slice:
        """Rows whose product with ``query`` may reach ``threshold``; none is missed.

        ``threshold`` over both lengths is the cosine a vector here needs. If it is steep, each
        of the query's largest coordinates bounds where that coordinate of a direction can lie;
        else only vectors that are too short are left out.
        """
        if threshold <= 0 or not length:
            return slice(0, 0) if threshold > 0 else slice(None)
        cosine = threshold / (length * self.longest) - 1e-9
        if cosine > 1:
            return slice(0, 0)
        if cosine < STEEP:
            return slice(0, int(np.searchsorted(-self.lengths, -threshold / length * (1 - 1e-9), "right")))
        unit = query / length
        near = None
        for at in np.argsort(-np.abs(unit))[:FOCUS]:
            middle, reach = unit[at] * cosine, np.sqrt((1 - cosine**2) * max(0.0, 1 - unit[at] ** 2)) + 1e-9
            low, high = middle - reach, middle + reach
            if unit[at] > cosine:  # the best direction for this coordinate is inside the cone
                high = 1.0
            elif unit[at] < -cosine:
                low = -1.0
            order, values = self.column(int(at))
            if near is None:
                near = order[np.searchsorted(values, low - 1e-9) : np.searchsorted(values, high + 1e-9, "right")]
            else:
                own = self.directions[near, at]
                near = near[(own >= low - 1e-9) & (own <= high + 1e-9)]
        return near


class Queries:
    """A block of queries with the best rows found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors**2).sum(axis=1))
        self.least = np.full(len(ids), -np.inf)

    def search(self, bucket: Bucket, best: list[list[tuple[int, int]]]) -> None:
        """Add to ``best`` the rows of ``bucket`` that are among a query's k best of those seen."""
        width = bucket.vectors.shape[1]
        queries = self.vectors if self.vectors.shape[1] == width else matrix(list(self.vectors), width)
        for i in range(len(self.ids)):
            rows = bucket.candidates(queries[i], self.lengths[i], self.least[i])
            ids = bucket.ids[rows]
            if not len(ids):
                continue
            scores = products(bucket.vectors[rows], queries[i])
            fit = np.flatnonzero((scores >= self.least[i]) & (ids != self.ids[i]))
            if not len(fit):
                continue
            if len(fit) > 4 * self.k:
                bound = np.partition(scores[fit], len(fit) - self.k)[len(fit) - self.k]
                fit = fit[scores[fit] >= bound]
            top = fit[np.lexsort((ids[fit], -scores[fit]))[: self.k]]
            best[i] = sorted([*best[i], *((-int(s), int(v)) for s, v in zip(scores[top], ids[top], strict=True))])[: self.k]
            if len(best[i]) == self.k:
                self.least[i] = max(self.least[i], -best[i][-1][0])


def usable_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """vec_id, whole (components times ``scale``, rounded down) and length, of usable vectors.

    Null ids and vectors, and those with null or non-finite components, take no part.
    """
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(fine)
    length = F.sqrt(F.aggregate("whole", F.lit(0.0), lambda total, x: total + x * x))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("whole")).withColumn("length", length)


def top_products(vectors: DataFrame, is_query, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; components are scaled and rounded down to whole
    numbers. ``is_query`` (a column) picks the queries; every row with another vec_id is a
    candidate. Ties go to the smaller vec_id; a query gets fewer rows if there are no more.
    Where vectors differ in size, missing components count as 0. A repeated row is a candidate
    as often as it occurs; a query whose vec_id has several vectors gets the best of them all.

    Vectors are written out by length. Queries go over them in blocks of bounded size, each
    task keeping the best rows it has seen, so thresholds rise and most buckets are cut short.
    """
    spark = vectors.sparkSession
    ranged = usable_vectors(vectors, scale).repartitionByRange(F.desc("length"), "vec_id")
    stored = materialise(ranged.sortWithinPartitions(F.desc("length"), "vec_id"), "vectors")
    queries = stored.where(is_query).select("vec_id", "whole").distinct()
    blocks = 1 + queries.count() // QUERY_BLOCK
    longest = stored.orderBy(F.desc("length"), "vec_id").limit(SEEDS).collect()
    if not longest:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    seeds = Bucket(np.array([r["vec_id"] for r in longest]), matrix([r["whole"] for r in longest]))
    parts = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        asked = Queries(np.array([r["vec_id"] for r in rows], np.int64), matrix([r["whole"] for r in rows]), k)
        asked.search(seeds, [[] for _ in rows])

        def answer(batches: Iterator[pd.DataFrame], asked: Queries = asked) -> Iterator[pd.DataFrame]:
            best: list[list[tuple[int, int]]] = [[] for _ in asked.ids]
            for batch in batches:
                for begin in range(0, len(batch), BUCKET):
                    some = batch.iloc[begin : begin + BUCKET]
                    asked.search(Bucket(some["vec_id"].to_numpy(), matrix(list(some["whole"]), asked.vectors.shape[1])), best)
            found = [(query, -score, vec_id) for query, own in zip(asked.ids, best, strict=True) for score, vec_id in own]
            yield pd.DataFrame(found, columns=["query_id", "score", "vec_id"])

        path = fresh_dir(spark, "llm-products")
        stored.select("vec_id", "whole").mapInPandas(answer, "query_id long, score long, vec_id long").write.parquet(path)
        parts.append(path)
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = spark.read.parquet(*parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
