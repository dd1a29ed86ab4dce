"""Find benchmark items inside documents, allowing for edits."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits allowed for each character of an item.
EDIT_SHARE = 0.05
#: Shorter items are searched for word by word, without edits.
LEAST_CHARS = 40
#: Different words that a short item needs to be evidence inside a longer text; two characters
#: of a script without spaces count as one word. With fewer, it matches only a text that is the item.
LEAST_WORDS = 4
#: Characters of items that are searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000

WORDS = re.compile(r"[^\W_]+")
#: Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and ideographs.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain(text: str | None) -> str:
    """Lower-cased words of letters and digits joined by single spaces."""
    return " ".join(WORDS.findall((text or "").lower()))


def is_evidence(item: str) -> bool:
    """Whether a short item, in plain words, is unlikely to stand in a text by chance."""
    return len(set(UNSPACED.sub(" ", item).split())) + len(set(UNSPACED.findall(item))) / 2 >= LEAST_WORDS


def stands_alone(text: str, begin: int, end: int) -> bool:
    """Whether ``text[begin:end]`` cuts no word of the text."""
    return (begin == 0 or text[begin - 1] == " " or bool(UNSPACED.match(text[begin]))) and (
        end == len(text) or text[end] == " " or bool(UNSPACED.match(text[end - 1]))
    )


def pieces_of(item: str, budget: int) -> list[tuple[int, str]]:
    """Cut ``item`` into ``budget + 1`` pieces with their offsets.

    ``budget`` edits can touch at most so many pieces, so one always stays whole.
    """
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def nearest(item: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and where the first such part ends.

    Myers' bit-parallel algorithm: one column of the edit matrix is two integers holding
    where the distance goes up and down.
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = every, 0, len(item)
    best, end = distance, 0
    for at, char in enumerate(text, 1):
        same = masks.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & every, up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | ~(diagonal | rise) & every, rise & diagonal
        if distance < best:
            best, end = distance, at
    return best, end


class ItemSearch:
    """One block of items, given as (item_id, plain text)."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self.items, self.edit_share = items, edit_share
        self.pieces = None

    def __getstate__(self):
        return {"items": self.items, "edit_share": self.edit_share, "pieces": None}

    def _compile(self) -> None:
        self.whole = {text: item_id for item_id, text in self.items if text}
        found: dict[str, list[tuple[int, int]]] = {}
        self.budgets = [int(len(text) * self.edit_share) for _, text in self.items]
        for i, (_, text) in enumerate(self.items):
            if len(text) >= LEAST_CHARS:
                for offset, piece in pieces_of(text, self.budgets[i]):
                    found.setdefault(piece, []).append((i, offset))
            elif is_evidence(text):
                found.setdefault(text, []).append((i, -1))
        self.pieces = ahocorasick.Automaton()
        for piece, places in found.items():
            self.pieces.add_word(piece, (len(piece), places))
        if found:
            self.pieces.make_automaton()

    def matches(self, text: str | None) -> list[tuple[int, int]]:
        """(item_id, edits) of every item the text holds within the item's budget."""
        if self.pieces is None:
            self._compile()
        text = plain(text)
        windows: dict[int, list[list[int]]] = {}
        found = {}
        if len(self.pieces):
            for end, (size, places) in self.pieces.iter(text):
                for i, offset in places:
                    if offset < 0:
                        if stands_alone(text, end + 1 - size, end + 1):
                            found[self.items[i][0]] = 0
                        continue
                    begin = end + 1 - size - offset - self.budgets[i]
                    until = begin + len(self.items[i][1]) + 2 * self.budgets[i]
                    spans = windows.setdefault(i, [])
                    if spans and begin <= spans[-1][1]:
                        spans[-1] = [min(begin, spans[-1][0]), max(until, spans[-1][1])]
                    else:
                        spans.append([begin, until])
        for i, spans in windows.items():
            item_id, item = self.items[i]
            edits = min(0 if item in text[max(0, a) : b] else nearest(item, text[max(0, a) : b])[0] for a, b in spans)
            if edits <= self.budgets[i]:
                found[item_id] = edits
        if text in self.whole:
            found[self.whole[text]] = 0
        return sorted(found.items())


def item_blocks(benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> Iterator[ItemSearch]:
    """The benchmark's different texts, a block of bounded size at a time.

    Items that read the same count as the one with the smallest item_id. Items without a
    letter or digit are left out: there is nothing to find.
    """
    clean = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "))
    items = (
        benchmark.where("item_id is not null").groupBy(clean.alias("key")).agg(F.min("item_id").alias("item_id"), F.min("text").alias("text")).where("key != ''")
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block) if blocks > 1 else items
        rows = sorted((r["item_id"], plain(r["text"])) for r in some.select("item_id", "text").collect())
        if rows:
            yield ItemSearch(rows, edit_share)


def contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id and edits, one row for each pair.

    Both sides are compared as lower-cased words, so case, punctuation and spacing never hide
    an item; beyond that, ``edit_share`` edits a character are allowed. Items under LEAST_CHARS
    characters must stand there word by word, and those of fewer than LEAST_WORDS different words match
    only documents that hold nothing else. Null and empty texts match nothing. ``benchmark`` is the query set: it is searched for in blocks of bounded
    size, each with one pass over the documents and no shuffle.
    """

    def search(block: ItemSearch) -> DataFrame:
        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True) for match in block.matches(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits"])

        return docs.select("doc_id", "text").mapInPandas(find, schema)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, edits int"
    found = [search(block) for block in item_blocks(benchmark, edit_share)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def holds_item(text: Column, block: ItemSearch) -> Column:
    """Whether the text holds any of the block's items."""

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(block.matches(t)) for t in texts], dtype=bool)

    return found(text)


def without_items(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for block in item_blocks(benchmark, edit_share):
        docs = docs.where(~holds_item(F.col("text"), block))
    return docs
