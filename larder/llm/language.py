"""Language identification with unigram pieces, summed over all ways to cut a word."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: Runs of letters, and of signs such as fractions and raised numbers, which ``letters_of`` removes.
#: Whatever stands between them says little about the language.
LETTERS = re.compile(r"[^\W\d_]+")
#: Words of up to so many bytes are scored many at a time, longer ones each on its own.
PART = 32
#: Longer words aren't remembered.
LONGEST = 1_000
#: Words a Python worker remembers the scores of.
REMEMBERED = 400_000
#: Words of several texts are scored together, about so many at a time.
WAITING = 200_000


def read_pieces(path: str) -> list[bytes]:
    """The vocabulary's pieces that can occur in a lower-cased word, in the file's order.

    Single bytes are always among them, so every word has at least one segmentation.
    """
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]

    def fits(piece: bytes) -> bool:
        if len(piece) == 1:
            return True
        text = piece.decode("utf-8", "ignore")
        letters = text[1:] if text[:1] == " " else text
        return text.encode() == piece and bool(LETTERS.fullmatch(letters)) and letters == letters.lower()

    return [p for p in pieces if fits(p) and len(p) <= PART]


class Trie:
    """All pieces as one table of moves: state and next byte to state."""

    def __init__(self, pieces: list[bytes]):
        states: dict[bytes, int] = {b"": 0}
        for piece in pieces:
            for i in range(1, len(piece) + 1):
                states.setdefault(piece[:i], len(states))
        used = sorted({b for p in pieces for b in p})
        self.column = np.zeros(256, np.int64)
        self.column[used] = np.arange(1, len(used) + 1)
        self.moves = np.full((len(states), len(used) + 1), -1, np.int32)
        for prefix, state in states.items():
            if prefix:
                self.moves[states[prefix[:-1]], self.column[prefix[-1]]] = state
        self.piece = np.full(len(states), -1, np.int32)
        self.piece[[states[p] for p in pieces]] = np.arange(len(pieces))


class Lattice:
    """Every segmentation of many words at once, as arcs from one byte position to another."""

    def __init__(self, words: list[bytes], trie: Trie):
        self.size = np.array([len(w) for w in words])
        self.longest = int(self.size.max(initial=0))
        joined = np.zeros((len(words), self.longest), np.uint8)
        for i, word in enumerate(words):
            joined[i, : len(word)] = np.frombuffer(word, np.uint8)
        columns = trie.column[joined]
        self.arcs = []
        for start in range(self.longest):
            rows = np.flatnonzero(self.size > start)
            state = np.zeros(len(rows), np.int32)
            for end in range(start + 1, self.longest + 1):
                inside = self.size[rows] >= end
                rows, state = rows[inside], state[inside]
                state = trie.moves[state, columns[rows, end - 1]]
                rows, state = rows[state >= 0], state[state >= 0]
                if not len(rows):
                    break
                piece = trie.piece[state]
                whole = piece >= 0
                if whole.any():
                    self.arcs.append((start, end, rows[whole], piece[whole]))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Summed probability of all ways to reach each position: (position, word, language)."""
        reach = np.zeros((self.longest + 1, len(self.size), chances.shape[1]))
        reach[0] = 1
        for start, end, rows, pieces in self.arcs:
            reach[end, rows] += reach[start, rows] * chances[pieces]
        return reach

    def totals(self, chances: np.ndarray) -> np.ndarray:
        return self.forward(chances)[self.size, np.arange(len(self.size))]

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``counts`` copies of the words, for one language."""
        reach = self.forward(chances[:, None])[:, :, 0]
        every = np.arange(len(self.size))
        left = np.zeros_like(reach)
        left[self.size, every] = counts / reach[self.size, every]
        found = np.zeros(len(chances))
        for start, end, rows, pieces in reversed(self.arcs):
            share = chances[pieces] * left[end, rows]
            left[start, rows] += share
            found += np.bincount(pieces, reach[start, rows] * share, len(chances))
        return found


def letters_of(run: str) -> list[str]:
    """The parts of a run that are letters only."""
    return [run] if run.isalpha() else "".join(c if c.isalpha() else " " for c in run).split()


def spaced(word: str) -> bytes:
    """The word's bytes after a space, as pieces that begin a word have one."""
    return b" " + word.encode("utf-8", "surrogatepass")


def parts_of(word: str) -> list[bytes]:
    """The word's bytes to learn from; of a long word, in parts that cut no character."""
    whole, parts = spaced(word), []
    while len(whole) > PART:
        end = next(i for i in range(PART, 0, -1) if whole[i] & 0xC0 != 0x80)
        parts.append(whole[:end])
        whole = whole[end:]
    return [*parts, whole]


def log_total(word: bytes, trie: Trie, chances: np.ndarray) -> np.ndarray:
    """Logarithm of the summed probability of all segmentations of a word of any length.

    The sums are carried along the word, and scaled down on the way so that none gets too small.
    """
    columns = trie.column[np.frombuffer(word, np.uint8)]
    reach = {0: np.ones(chances.shape[1])}
    scale = np.zeros(chances.shape[1])
    for start in range(len(word)):
        here = reach.pop(start)
        scale += np.log(here)
        for end in list(reach):
            reach[end] = reach[end] / here
        state = 0
        for end in range(start, len(word)):
            state = trie.moves[state, columns[end]]
            if state < 0:
                break
            if (piece := trie.piece[state]) >= 0:
                reach[end + 1] = reach.get(end + 1, 0) + chances[piece]
    return scale + np.log(reach[len(word)])


@dataclass
class LanguageModel:
    """Piece probabilities per language over a fixed vocabulary."""

    pieces: list[bytes]
    languages: list[str]
    chances: np.ndarray
    _trie: Trie | None = field(default=None, repr=False)
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _logs: list[np.ndarray] = field(default_factory=list, repr=False)

    def __getstate__(self):
        return vars(self) | {"_trie": None, "_known": {}, "_logs": []}

    @classmethod
    def fit(cls, pieces: list[bytes], words: pd.DataFrame, rounds: int = 4, smoothing: float = 0.1) -> LanguageModel:
        """Learn from rows (lang, word, n) by expectation maximisation over all segmentations."""
        trie = Trie(pieces)
        languages = sorted(words["lang"].unique()) if len(words) else []
        chances = np.full((len(pieces), len(languages)), 1 / len(pieces))
        for k, language in enumerate(languages):
            own = words[words["lang"] == language]
            counted: dict[bytes, int] = {}
            for word, n in zip(own["word"], own["n"], strict=True):
                for part in parts_of(word):
                    counted[part] = counted.get(part, 0) + n
            lattice, n = Lattice(list(counted), trie), np.array(list(counted.values()), float)
            for _ in range(rounds):
                found = lattice.expected(chances[:, k], n) + smoothing
                chances[:, k] = found / found.sum()
        return cls(pieces, languages, chances, trie)

    def _learn(self, words: set[str]) -> None:
        """Remember the log-probability of ``words`` in every language."""
        new = [w for w in words if w not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._known, self._logs, new = {}, [], list(words)
        new.sort(key=len)
        at = sum(map(len, self._logs))
        short = [w for w in new if len(spaced(w)) <= PART]
        for begin in range(0, len(short), 5_000):
            self._logs.append(np.log(Lattice([spaced(w) for w in short[begin : begin + 5_000]], self._trie).totals(self.chances)))
        long = [w for w in new if len(spaced(w)) > PART]
        self._logs += [log_total(spaced(w), self._trie, self.chances)[None] for w in long]
        self._known.update(zip(short + long, range(at, at + len(new)), strict=True))
        self._logs = [np.concatenate(self._logs)] if new else self._logs

    def predict(self, texts: Iterable[str | None]) -> list[tuple[str, float]]:
        """Language and its posterior probability for each text; all languages equally likely before."""
        if self._trie is None:
            self._trie = Trie(self.pieces)
        found: list[tuple[str, float]] = []
        waiting: list[list[str]] = []
        held = 0
        for text in texts:
            waiting.append(LETTERS.findall(text.lower()) if text and self.languages else [])
            held += len(waiting[-1])
            if held > WAITING:
                found += self._score(waiting)
                waiting, held = [], 0
        return found + self._score(waiting)

    def _score(self, texts: list[list[str]]) -> list[tuple[str, float]]:
        every = {word for words in texts for word in words}
        if odd := {word for word in every if not word.isalpha()}:
            texts = [words if odd.isdisjoint(words) else [part for word in words for part in letters_of(word)] for words in texts]
            every = {word for words in texts for word in words}
        self._learn(every)
        found = []
        for words in texts:
            if not words:
                found.append((UNKNOWN, 0.0))
                continue
            rows = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
            logs = self._logs[0][rows].sum(axis=0)
            best = int(logs.argmax())
            found.append((self.languages[best], float(1 / np.exp(logs - logs[best]).sum())))
        for word in every:
            if len(word) > LONGEST:
                del self._known[word]
        return found


def fit_language_model(
    labelled: DataFrame, vocabulary: str, docs_per_language: int = 2_000, words_per_language: int = 30_000
) -> LanguageModel:
    """Train on (doc_id, text, lang) rows; rows without text or lang teach nothing.

    About ``docs_per_language`` documents of each language are read, chosen by a hash of
    doc_id, and their ``words_per_language`` most frequent words go to the driver.
    """
    usable = labelled.where("lang is not null and text is not null and doc_id is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, docs_per_language / size)).otherwise(share)
    words = (
        usable.where(draw < share)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
        .where(F.col("place") <= words_per_language)
        .select("lang", "word", "n")
    )
    return LanguageModel.fit(read_pieces(vocabulary), words.toPandas())


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) for each whole text: ``und`` and 0 if it is null or has no letter."""
    sent = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(sent.value.predict(texts), columns=["lang", "score"])

    return of(text)
