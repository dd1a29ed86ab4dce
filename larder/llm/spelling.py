"""Group spelling variants: words one edit apart, found with k-d trees over their letter counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.shared import materialise

#: Letters are A-Z, a-z and what Latin-1 has from U+00C0 on. Only A-Z are lower-cased.
LETTERS = bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c in LETTERS else 32 for c in range(256))
COLUMN = np.array([max(0, LETTERS.find(c)) for c in range(256)])
#: Different words that a task counts before it hands them on, and how many it hands on at a time.
COUNTED, HANDED = 100_000, 10_000
#: Words that split the space into cells; all words are then placed in these.
SAMPLE = 100_000
#: Words of a cell, which one task searches, and of a leaf of its tree.
CELL, LEAF = 25_000, 32

NEAR = "word string, n_near long, form_n long, form string"


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 5) -> DataFrame:
    """How often each word of ``least_letters`` or more occurs: (word, n).

    Words are maximal runs of letters (see LETTERS) of whole texts, A-Z lower-cased. Null texts
    have none.
    """

    def found(counts: Counter) -> Iterator[pd.DataFrame]:
        words = ((word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= least_letters)
        while some := list(islice(words, HANDED)):
            yield pd.DataFrame(some, columns=["word", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                if value:
                    counts.update(value.encode("latin-1", "replace").translate(LOWER).split())
                    if len(counts) > COUNTED:
                        yield from found(counts)
                        counts.clear()
        yield from found(counts)

    return docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def codes_of(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in every word; 255 stands for more, which only brings words closer."""
    out = np.empty((len(codes), len(LETTERS)), np.uint8)
    step = max(1, 2_000_000 // codes.shape[1])
    for begin in range(0, len(codes), step):
        some = codes[begin : begin + step]
        cells = np.arange(len(some))[:, None] * len(LETTERS) + COLUMN[some]
        out[begin : begin + step] = np.minimum(np.bincount(cells.ravel(), minlength=len(some) * len(LETTERS)), 255).reshape(len(some), -1)
    return out


class LetterTree:
    """A k-d tree over letter counts; each leaf is a box of the space.

    A node is (letter, limit, least, most, low child, high child): words with at most ``limit`` of
    the letter lie in the low child. ``least`` and ``most`` bound the letter above the split.
    Leaves are numbered; ``members`` holds the rows each was built from.
    """

    def __init__(self, counts: np.ndarray, leaf: int):
        self.nodes: list[tuple[int, ...] | int] = []
        self.members: list[np.ndarray] = []
        self._build(counts, np.arange(len(counts)), leaf, [0] * len(LETTERS), [255] * len(LETTERS))

    def _build(self, counts: np.ndarray, rows: np.ndarray, leaf: int, least: list[int], most: list[int]) -> int:
        at = len(self.nodes)
        self.nodes.append(len(self.members))
        here = counts[rows]
        split = self._split(here) if len(rows) > leaf else None
        if split is None:
            self.members.append(rows)
            return at
        letter, limit = split
        low = here[:, letter] <= limit
        old_least, old_most = least[letter], most[letter]
        most[letter] = limit
        left = self._build(counts, rows[low], leaf, least, most)
        least[letter], most[letter] = limit + 1, old_most
        right = self._build(counts, rows[~low], leaf, least, most)
        least[letter] = old_least
        self.nodes[at] = (letter, limit, old_least, old_most, left, right)
        return at

    @staticmethod
    def _split(here: np.ndarray) -> tuple[int, int] | None:
        """The letter and limit that halve the words best; none if all have the same letters."""
        above = np.array([(here > limit).sum(axis=0) for limit in range(3)])
        off = np.abs(2 * above - len(here))
        limit, letter = divmod(int(off.argmin()), here.shape[1])
        if off[limit, letter] < len(here):
            return letter, limit
        low, high = here.min(axis=0).astype(int), here.max(axis=0).astype(int)
        letter = int((high - low).argmax())
        return (letter, int(low[letter] + high[letter]) // 2) if high[letter] > low[letter] else None

    def reach(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(leaf, rows, distance) where a word with up to ``more`` and ``fewer`` letters than a row's may lie.

        Boxes further away are pruned. The distance is 0 only in the row's own box.
        """
        none = np.zeros(len(counts), np.int16)
        open_ = [(0, np.arange(len(counts)), none, none)]
        while open_:
            at, rows, up, down = open_.pop()
            node = self.nodes[at]
            if isinstance(node, int):
                yield node, rows, up + down
                continue
            letter, limit, least, most, left, right = node
            value = counts[rows, letter].astype(np.int16)
            lost = down + np.maximum(value - limit, 0) - np.maximum(value - most, 0)
            gained = up + np.maximum(limit + 1 - value, 0) - np.maximum(least - value, 0)
            for child, gain, loss in ((left, up, lost), (right, gained, down)):
                near = (gain <= more) & (loss <= fewer)
                if near.any():
                    open_.append((child, rows[near], gain[near], loss[near]))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b``, words of one length, differ in exactly one letter (as a matrix)."""
    differ = np.zeros((len(a), len(b)), np.int32)
    for i in range(a.shape[1]):
        differ += a[:, i, None] != b[None, :, i]
    return differ == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``b`` are a row of ``a`` with one more letter (as a matrix)."""
    length = a.shape[1]
    same = np.zeros((len(a), len(b)), np.int32)
    for columns in (range(length), range(length - 1, -1, -1)):
        shift = int(columns.step < 0)
        going = np.ones(same.shape, bool)
        for i in columns:
            going &= a[:, i, None] == b[None, :, i + shift]
            same += going
    return same >= length


def near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """What a cell adds to each word's near words: how many, and the most frequent.

    ``own`` marks the words that lie in the cell, all of one length. The others are of that length or one letter shorter and
    may have near words there. Pairs of equal length are found from both sides, each in the
    other's cell; the others only here, so both words get them.
    """
    cell = cell.sort_values("word", ignore_index=True)
    lengths = cell["word"].str.len().to_numpy()
    own = np.flatnonzero(cell["own"])
    if not len(own):
        return pd.DataFrame(columns=["word", "n_near", "form_n", "form"], dtype=object)
    length = lengths[own[0]]
    codes = codes_of(cell["word"].iloc[own].tolist())
    tree = LetterTree(letter_counts(codes), LEAF)
    pairs = [np.zeros((2, 0), np.int64)]
    for size, fewer, verify in ((length, 1, one_replaced), (length - 1, 0, one_inserted)):
        rows = np.flatnonzero(lengths == size)
        if not len(rows):
            continue
        asked = codes_of(cell["word"].iloc[rows].tolist())
        for leaf, some, _ in tree.reach(letter_counts(asked), 1, fewer):
            members = tree.members[leaf]
            step = max(1, 4_000_000 // len(members))
            for begin in range(0, len(some), step):
                part = some[begin : begin + step]
                left, right = np.nonzero(verify(asked[part], codes[members]))
                found = np.array([rows[part[left]], own[members[right]]])
                pairs += [found, found[::-1]] if size < length else [found]
    word, near = np.concatenate(pairs, axis=1)
    n = cell["n"].to_numpy()
    best = np.lexsort((near, -n[near], word))
    word, near = word[best], near[best]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return pd.DataFrame(
        {"word": cell["word"].to_numpy()[word[first]], "n_near": np.diff(first, append=len(word)), "form_n": n[near[first]], "form": cell["word"].to_numpy()[near[first]]}
    )


def near_words(words: DataFrame) -> DataFrame:
    """For each word of (word, n) with near words: n_near, and the most frequent (form, form_n).

    Two words are near if one inserted, deleted or replaced letter turns one into the other; ties
    go to the smaller word. One edit changes letter counts by two at most. So the words of each
    length are split into cells by a k-d tree over their letter counts, every word is sent to the
    cells that near words may lie in, and each cell is searched with a tree of its own. The
    upper trees are fitted to about SAMPLE words; all words are placed and searched.
    ``words`` is read several times, so pass a written table.
    """
    lengths = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    total = sum(lengths.values())
    some: dict[int, list[str]] = {}
    for row in words.where(F.pmod(F.xxhash64("word"), F.lit(max(1, total))) < SAMPLE).select("word").collect():
        some.setdefault(len(row[0]), []).append(row[0])
    trees, cells = {}, 0
    for length, n in sorted(lengths.items()):
        sample = some.get(length, [])
        counts = letter_counts(codes_of(sample)) if sample else np.zeros((0, len(LETTERS)), np.uint8)
        tree = LetterTree(counts, ceil(len(sample) / ceil(n / CELL)))
        trees[length] = (cells, tree)
        cells += len(tree.members)
        tree.members = [None] * len(tree.members)  # only the boxes are needed from here on

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(codes_of(group["word"].tolist()))
                for size, fewer in ((length, 1), (length + 1, 0)):
                    if size in trees:
                        first, tree = trees[size]
                        for leaf, rows, distance in tree.reach(counts, 1, fewer):
                            yield group.iloc[rows].assign(cell=first + leaf, own=(distance == 0) & (size == length))

    placed = words.select("word", "n").mapInPandas(place, "word string, n long, cell int, own boolean")
    found = placed.repartition(max(1, cells), "cell").groupBy("cell").applyInPandas(near_in_cell, NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form"
    )


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of (word, form): where following the forms ends.

    Forms must not lead in circles. Each step doubles how far every word has come.
    """
    reached = materialise(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = reached.join(ahead, "root", "left")
        reached = materialise(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not reached.where("moved").limit(1).count():
            return reached.drop("moved")
        reached = reached.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the documents with the more usual spelling it may be a variant of.

    Columns: word, n (occurrences), n_near (words one edit away), form (the most frequent of
    these, if it occurs at least ``ratio`` times as often, else null), form_n, and root (where
    the forms lead in the end, or the word itself). Words have at least ``least_letters`` letters and
    ``least_count`` occurrences in all documents; see ``word_counts`` and ``near_words``.
    Documents without such words give no rows. Other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent, or they could lead in circles")
    words = materialise(word_counts(docs, text, least_letters).where(F.col("n") >= least_count), "words")
    usual = F.col("form_n") >= ratio * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *[F.when(usual, F.col(c)).alias(c) for c in ("form", "form_n")]
    )
    found = materialise(found, "forms")
    return found.join(roots(found.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
