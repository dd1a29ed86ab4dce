"""Pack token sequences of documents into as few fixed-size training sequences as possible."""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import islice
from math import ceil
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.shared import materialise, number_within

CAPACITY = 4096
#: Words a Python worker remembers the token ids of, and their longest length.
REMEMBERED, LONGEST = 1_200_000, 40
#: Marks that tokenizers split from the letters before them.
MARKS = ".,;:!?*%&$#|"
#: Lengths one search looks at before the best plan so far is kept.
WORK = 10_000_000

#: How many documents of which lengths share a sequence, longest first.
Filling = tuple[tuple[int, int], ...]
Plan = list[tuple[Filling, int]]


def tokens_in(filling: Filling) -> int:
    return sum(length * n for length, n in filling)


class Letters(dict):
    """How a tokenizer's model sees each letter, found out when the letter first occurs."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normal = self.tokenizer.normalizer.normalize_str(chr(code))
        self[code] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))
        return self[code]


class WordTokenizer:
    """A tokenizer that looks up words it has met before.

    For tokenizers that ignore case, split at white space, which they drop, and between letters
    and punctuation: a text's ids are then those of its words, one after another.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, Letters(self.tokenizer)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        every = set().union(*split)
        if len(self.known) + len(every) > REMEMBERED:
            self.known.clear()
        self._encode_whole([mark for mark in {word[len(word.rstrip(MARKS)) :] for word in every} if mark not in self.known])
        self._encode_whole([word for word in every if word not in self.known and not self._encode_letters(word)])
        found = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in every:
            if len(word) > LONGEST:
                self.known.pop(word, None)
                self.known.pop(word.rstrip(MARKS).lower(), None)
        return found

    def _encode_letters(self, word: str) -> bool:
        """Remember the ids of a word of letters and marks; other words are left alone.

        Its letters are one piece for the model, unless normalization joins some of them or,
        as for the Greek sigma, their lower case depends on their neighbours.
        """
        letters = word.rstrip(MARKS)
        lower = letters.lower()
        if not lower.isalpha() or "\u03a3" in letters or not is_normalized("NFC", letters):
            return False
        ids = self.known.get(lower)
        if ids is None:
            tokens = self.model.tokenize(lower if lower.isascii() else lower.translate(self.letters))
            ids = self.known[lower] = pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if len(letters) < len(word):
            ids += self.known[word[len(letters) :]]
        self.known[word] = ids
        return True

    def _encode_whole(self, words: list[str]) -> None:
        for begin in range(0, len(words), 10_000):
            some = words[begin : begin + 10_000]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.known[word] = pack(f"<{len(found.ids)}I", *found.ids)


_loaded: dict[str, WordTokenizer] = {}


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids, ``end_id`` last, into pieces of at most ``capacity``.

    Rows: doc_id, piece (from 0), start (ids of the document before it), length and ids
    (binary, little-endian unsigned 32-bit). Only documents longer than ``capacity`` are cut.
    A null text counts as empty and gives one piece holding only ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if tokenizer not in _loaded:
            _loaded[tokenizer] = WordTokenizer(tokenizer)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                some = batch.iloc[begin : begin + 500]
                rows = []
                texts = [text or "" for text in some["text"]]
                for doc_id, ids in zip(some["doc_id"], _loaded[tokenizer].encode(texts), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing over (length: how many), as fillings and how often each is used."""
    open_rooms: list[int] = []  # sorted rooms that partly filled sequences have left
    groups: dict[int, list[tuple[Filling, int]]] = {}

    def keep(filling: Filling, times: int) -> None:
        room = capacity - tokens_in(filling)
        if room not in groups:
            groups[room] = []
            insort(open_rooms, room)
        groups[room].append((filling, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_right(open_rooms, length - 1)
            if at == len(open_rooms):
                each = capacity // length
                if left >= each:
                    keep(((length, each),), left // each)
                if left % each:
                    keep(((length, left % each),), 1)
                break
            room = open_rooms[at]
            filling, times = groups[room].pop()
            if not groups[room]:
                del groups[room]
                open_rooms.pop(at)
            each = min(room // length, left)
            used = min(times, left // each)
            keep((*filling, (length, each)), used)
            if times > used:
                keep(filling, times - used)
            left -= used * each
    return [group for room in open_rooms for group in groups[room]]


def fillings(counts: dict[int, int], lengths: list[int], capacity: int) -> Iterator[Filling]:
    """All undominated ways to fill a sequence around its longest document, least waste first.

    Bit sets hold which sums the shortest lengths can reach, so that only fillings that exist are
    followed up, those with longer documents first. A filling is dominated if a document fits beside
    it, or a longer one fits in place of one of its own. ``counts`` and ``lengths`` (sorted)
    must not change while fillings are drawn.
    """
    first, room = lengths[-1], capacity - lengths[-1]
    usable = lengths[: bisect_right(lengths, room)]
    spare = [counts[length] - (length == first) for length in usable]
    every, sums = (1 << room + 1) - 1, [1]
    for length, n in zip(usable, spare, strict=True):
        reached, step, n = sums[-1], 1, min(n, room // length)
        while n:
            step = min(step, n)
            reached |= reached << length * step & every
            n -= step
            step *= 2
        sums.append(reached)

    def split(total: int, at: int) -> Iterator[Filling]:
        """Ways to reach ``total`` with the first ``at`` lengths; as deep as a filling has lengths."""
        at = min(at, bisect_right(usable, total))
        while at:
            length = usable[at - 1]
            at -= 1
            for n in range(min(spare[at], total // length), 0, -1):
                if sums[at] >> total - n * length & 1:
                    for rest in split(total - n * length, at):
                        yield ((length, n), *rest)
            if not sums[at] >> total & 1:
                return
        if not total:
            yield ()

    def dominated(filling: Filling, waste: int) -> bool:
        used = dict(filling)
        free = [length for length, n in zip(usable, spare, strict=True) if n > used.get(length, 0)]
        if free and free[0] <= waste:
            return True
        return any(bisect_right(free, length + waste) > bisect_right(free, length) for length in used)

    left = sums[-1]
    while left:
        total = left.bit_length() - 1
        left ^= 1 << total
        for rest in split(total, len(usable)):
            if total == room or not dominated(rest, room - total):
                yield ((first, 1 + rest[0][1]), *rest[1:]) if rest and rest[0][0] == first else ((first, 1), *rest)


def complete_bins(counts: dict[int, int], capacity: int = CAPACITY, work: int = WORK) -> Plan:
    """Plan sequences for (length: how many) by bin completion, branch and bound.

    The best-fit plan is the first incumbent. Around the longest document left, the
    undominated fillings are tried one after another, each as often as the counts allow, and
    given up once the waste so far rules out fewer sequences than the incumbent's. The search
    ends when the lower bound is met or after about ``work`` lengths looked at; the best plan
    found is returned, so no document is ever left out.
    """
    plan = best_fit(counts, capacity)
    total = sum(length * n for length, n in counts.items())
    least = max(ceil(total / capacity), sum(n for length, n in counts.items() if 2 * length > capacity))
    size = sum(times for _, times in plan)
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    chosen: Plan = []
    tried, waste, done = [0], 0, 0  # tried: fillings drawn at each level; they are drawn again when the search returns

    def take(filling: Filling, times: int) -> None:
        for length, n in filling:
            before = left.get(length, 0)
            left[length] = before - times * n
            if not left[length]:
                lengths.remove(length)
            elif not before:
                insort(lengths, length)

    while tried and size > least and done < work:
        filling = next(islice(fillings(left, lengths, capacity), tried[-1], None), None) if lengths else None
        done += (len(lengths) + 10) * (tried[-1] + 1)
        if filling is not None:
            tried[-1] += 1
            times = min(left[length] // n for length, n in filling)
            lost, most = capacity - tokens_in(filling), (size - 1) * capacity - total - waste
            if lost <= most:
                times = min(times, most // lost) if lost else times
                take(filling, times)
                chosen.append((filling, times))
                waste += times * lost
                tried.append(0)
                if lengths:
                    continue
                plan, size = list(chosen), sum(times for _, times in chosen)
        # Nothing is left to pack, or the next filling wastes too much, as then do all after it.
        tried.pop()
        if chosen:
            undone, times = chosen.pop()
            take(undone, -times)
            waste -= times * (capacity - tokens_in(undone))
    return plan


def _places(plan: Plan) -> dict[int, np.ndarray]:
    """Per length, runs of places in the order documents of that length take them.

    Columns: first rank, first sequence, how many in each sequence, offset of the first.
    """
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for filling, times in plan:
        offset = 0
        for length, each in filling:
            runs.setdefault(length, []).append((ranks.get(length, 0), sequence, each, offset))
            ranks[length] = ranks.get(length, 0) + times * each
            offset += each * length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in runs.items()}


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length and any other columns).

    Only how many pieces have each length goes to the driver, at most ``capacity`` numbers;
    the plan made from them says where the n-th piece of a length belongs. ``pieces`` is read
    more than once, so pass a written table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(complete_bins(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        rank = ranks.to_numpy()
        for length, rows in lengths.groupby(lengths).indices.items():
            runs = places[length]
            run = runs[np.searchsorted(runs[:, 0], rank[rows], "right") - 1]
            inside = rank[rows] - run[:, 0]
            sequence[rows] = run[:, 1] + inside // run[:, 2]
            offset[rows] = run[:, 3] + inside % run[:, 2] * length
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1024))
    ranked = number_within(pieces, ["length"], part, ["doc_id", "piece"], "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents: the rows of ``tokenized`` with sequence_id and offset.

    A sequence's content is its pieces' ids in the order of offset, without gaps.
    """
    return assign_sequences(materialise(tokenized(docs, tokenizer, end_id, capacity), "pieces"), capacity)
