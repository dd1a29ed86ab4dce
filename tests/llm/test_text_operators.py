"""Language, near-duplicate, decontamination, licence and packing operators against plain versions."""

import os
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from larder.llm import decontaminate, language, licenses, packing, simhash
from larder.llm.language import Lattice, LanguageModel, Trie

from ..conftest import data_dir

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), language.VOCABULARY)
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id long, text string, lang string, source string"


def roots(pairs, nodes):
    """Smallest node reachable from each, by plain union-find."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


# --- language ---------------------------------------------------------------------------


def segmentations(word, pieces):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in pieces:
            for rest in segmentations(word[size:], pieces):
                yield [word[:size], *rest]


def test_forward_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba", b"aba"]
    chances = np.random.default_rng(3).dirichlet(np.ones(len(pieces)), 2).T
    words = [b" abab", b" b", b" aabba"]
    totals = Lattice(words, Trie(pieces)).totals(chances)
    for word, found in zip(words, totals, strict=True):
        for k in range(2):
            plain = sum(np.prod([chances[pieces.index(p), k] for p in way]) for way in segmentations(word, pieces))
            assert found[k] == pytest.approx(plain)


def test_long_words_are_summed_whole():
    """The sum carried along a word equals the lattice's, and parts to learn from cut no character."""
    pieces = [*[bytes([b]) for b in " ab".encode()], b"ab", b"aba", b"ba" * 5]
    chances = np.random.default_rng(3).dirichlet(np.ones(len(pieces)), 2).T
    words = [b" " + bytes(random.Random(i).choices(b"ab", k=n)) for i, n in enumerate([1, 7, 60, 200])]
    trie = Trie(pieces)
    for word, total in zip(words, Lattice(words, trie).totals(chances), strict=True):
        assert language.log_total(word, trie, chances) == pytest.approx(np.log(total))
    assert np.isfinite(language.log_total(b" " + b"ab" * 5_000, trie, chances)).all()
    parts = language.parts_of("\u6587\u5b57" * 40)
    assert "".join(p.decode() for p in parts) == " " + "\u6587\u5b57" * 40 and max(map(len, parts)) <= language.PART


def test_expected_counts_match_listed_segmentations():
    pieces = [b" ", b"a", b"b", b"ab", b" a"]
    chances = np.array([0.3, 0.2, 0.2, 0.2, 0.1])
    found = Lattice([b" ab"], Trie(pieces)).expected(chances, np.array([5.0]))
    ways = [(w, np.prod([chances[pieces.index(p)] for p in w])) for w in segmentations(b" ab", pieces)]
    total = sum(c for _, c in ways)
    for i, piece in enumerate(pieces):
        assert found[i] == pytest.approx(5 * sum(c * w.count(piece) for w, c in ways) / total)


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_language_model(docs.where(~held_out), VOCABULARY)
    rows = docs.where(held_out).select("lang", language.language_of(F.col("text"), model).alias("found")).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["found"]["score"] <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    rows = [(i, t, "en" if i % 2 else "de", None) for i, t in enumerate(["der Hund und die Katze", "the dog and the cat"] * 20)]
    odd = [(100, None, "en", None), (101, "", None, None), (102, "12 $$ 3 \u00bd \u00b2 \u2460", "de", None), (103, "the cat " * 50_000, None, None), (None, "x" * 999, "en", None)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    model = language.fit_language_model(docs, VOCABULARY)
    found = {r["doc_id"]: r["f"] for r in docs.select("doc_id", language.language_of(F.col("text"), model).alias("f")).collect()}
    assert [tuple(found[i]) for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert found[103]["lang"] == "en" and found[0]["lang"] == "de" and found[None]["lang"] in ("de", "en")


def test_no_labelled_documents_leave_languages_unknown(spark):
    docs = spark.createDataFrame([], DOCS)
    model = language.fit_language_model(docs, VOCABULARY)
    assert model.languages == [] and model.predict(["some words"]) == [("und", 0.0)]


def test_a_small_memory_gives_the_same_scores(monkeypatch):
    words = pd.DataFrame([("en", "the", 5), ("en", "cat", 2), ("de", "die", 5), ("de", "katze", 2)], columns=["lang", "word", "n"])
    model = LanguageModel.fit(language.read_pieces(VOCABULARY), words)
    texts = ["the cat", "die katze", "a cat the", "eine andere katze"] * 3
    whole = model.predict(texts)
    monkeypatch.setattr(language, "REMEMBERED", 3)
    monkeypatch.setattr(language, "WAITING", 2)
    assert [w[0] for w in model.predict(texts)] == [w[0] for w in whole]


# --- near duplicates --------------------------------------------------------------------


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split() if w]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("paired", [1, 64])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(5)
    base = [" ".join(rng.choice(["ab", "cd", "ef", "gh", "ij", "É"]) for _ in range(rng.choice([1, 2, 40, 400]))) for _ in range(40)]
    near = [t.rsplit(" ", 1)[0] + " zz" for t in base for _ in range(3)] + ["Zz " + t for t in base]
    texts = [*base, *near, *base[:5], None, "", " \n", "A B", "a  b"]
    docs = spark.createDataFrame([(i * 3, t, None, None) for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] for i, r in found.items()} == prints
    pairs = [(a, b) for a in prints for b in prints if a < b and bin((prints[a] ^ prints[b]) & (2**64 - 1)).count("1") <= 2]
    assert {i: r["component_id"] for i, r in found.items()} == roots(pairs, prints)


def test_every_close_pair_of_fingerprints_is_connected(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRED", 8)
    rng = random.Random(1)
    near = [0x0F0F << 30 ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(300)]
    prints = {p - (1 << 64) if p >> 63 else p for p in [*near, *(rng.getrandbits(64) for _ in range(200))]}
    edges = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "print long"), 2)
    found = roots([tuple(r) for r in edges.collect()], prints)
    assert found == roots([(a, b) for a in prints for b in prints if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 2], prints)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(4, text, "en", "a"), (2, text, "en", "b"), (2, text, "en", "b"), (7, text + " ", "en", "c"), (9, "another", "en", "d"), (None, text, "en", "e")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert sorted(tuple(r) for r in kept.collect()) == [(2, text, "en", "b"), (9, "another", "en", "d")]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


# --- decontamination --------------------------------------------------------------------


def edits_within(item, text):
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (char != other)))
        row = new
    return min(row)


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(2)
    for _ in range(400):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 60)))
        assert decontaminate.nearest(item, text)[0] == edits_within(item, text)


@pytest.mark.parametrize("block", [4_000_000, 300])
def test_contaminated_documents_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    rng = random.Random(4)
    words = ["tree", "river", "stone", "bird", "cloud", "of", "the", "in"]
    items = [" ".join(rng.choice(words) for _ in range(30)) for _ in range(12)]
    texts = [None, "", "river", "short item", "Short   ITEM!"]
    for item in items:
        for edits in (0, 2, 6, 9, 15):
            changed = list(item)
            for at in rng.sample(range(len(item)), edits):
                changed[at] = rng.choice(["", "x", changed[at] + "y"])
            texts.append("Before it. " + "".join(changed).upper() + " -- after it")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, ""), (50, "short item"), (51, items[0]), (52, "?!")], "item_id long, text string")
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontaminate.contaminated(docs, benchmark).collect()}
    wanted = {(3, 50): 0, (4, 50): 0}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            edits = edits_within(item, decontaminate.plain(text))
            if edits <= int(len(item) * decontaminate.EDIT_SHARE):
                wanted[i, k] = edits
    assert found == wanted
    kept = {r["doc_id"] for r in decontaminate.without_items(docs, benchmark).collect()}
    assert kept == set(range(len(texts))) - {i for i, _ in wanted}
    assert decontaminate.contaminated(docs, benchmark.where("false")).count() == 0


def test_short_items_are_found_word_by_word(spark):
    items = ["Who wrote the Iliad?", "\u6cd5\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc", "the end", "to be or"]
    texts = ["Quiz. who wrote the iliad (1 point)", "Who wrote the Iliads?", "\u8bf7\u95ee\u6cd5\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc\u5440", "This is the end of it.", "The end!", "to be or not"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.contaminated(docs, benchmark).collect()
    assert {tuple(r) for r in found} == {(0, 0, 0), (2, 1, 0), (4, 2, 0)}


# --- licences ---------------------------------------------------------------------------


def test_marked_regions_of_templates():
    automaton = licenses.NoticeAutomaton([("a", "use [it only] for {good|no evil} [or] {2} ends"), ("b", "for good")])

    def found(text):
        return [(automaton.names[t], first, after) for t, first, after in automaton.matches(text.encode().split())]

    assert found("use for good ends") == [("a", 0, 4), ("b", 1, 3)]
    assert found("we use it only for no evil or other such ends now") == [("a", 1, 11)]
    assert found("use it for good ends") == [("b", 2, 4)]
    assert found("use for good one two three ends") == [("b", 1, 3)]
    assert found("") == []


def labels(text):
    automaton = licenses.NoticeAutomaton(licenses.TEMPLATES)
    return {automaton.names[t] for t, *_ in automaton.matches(licenses.WORD.findall(text.encode().lower()))}


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("Licensed under the GNU General Public License v3.0.", "gpl-3"),
        ("licensed under the GNU General Public License, version 2", "gpl-2"),
        ("Licensed under the Apache License v2.0", "apache-2"),
        ("Licensed under the Apache License, Version 2.0 (the License)", "apache-2"),
        ("licensed under the Mozilla Public License v2.0", "mpl-2"),
        ("subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2"),
        ("under the GNU Affero General Public License v3.0", "agpl-3"),
    ],
)
def test_versions_of_notices(text, label):
    assert labels(text) == {label}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""


@pytest.mark.parametrize(
    ("text", "label", "wording", "altered"),
    [
        (MIT, "mit", "shall be included in all copies", "may be left out of all copies"),
        (BSD, "bsd", "must retain the above", "need not retain the above"),
        (BSD, "bsd", "may be used to endorse", "may always be used to endorse"),
        (ISC, "isc", "appear in all copies", "appear in paid copies"),
    ],
)
def test_licences_with_altered_conditions_have_no_label(text, label, wording, altered):
    """The altered licences are made up for this test."""
    assert labels(text) == {label}
    assert wording in text
    assert labels(text.replace(wording, altered)) == set()


def test_bsd_licences_of_two_and_four_clauses():
    start, third = BSD.index("3. Neither"), BSD.index("THIS SOFTWARE IS")
    advertising = (
        "3. All advertising materials mentioning features or use of this software must display the following acknowledgement:"
        " This product includes software developed by the Example Project.\n4"
    )
    assert labels(BSD[:start] + BSD[third:]) == {"bsd"}
    assert labels(BSD[:start] + advertising + BSD[start + 1 :]) == {"bsd"}


def test_phrases_match_a_plain_search(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    extra = spark.createDataFrame([(-1, None), (-2, ""), (-3, "CC-BY-NC, cc by nc; Under the MIT-license under the mit license"), (-4, "é")], "doc_id long, text string")
    docs = docs.unionByName(extra)
    found = {r["doc_id"]: r for r in licenses.license_notices(docs).collect()}
    for doc_id, text in docs.collect():
        words = licenses.WORD.findall((text or "").encode().lower())
        plain = []
        for phrase, label in licenses.PHRASES.items():
            parts = phrase.encode().split()
            plain += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
        assert found[doc_id]["n_words"] == len(words)
        assert sorted((n["first"], n["label"]) for n in found[doc_id]["notices"] if n["phrase"]) == sorted(plain)
        assert 0 <= found[doc_id]["covered"] <= len(words)


# --- packing ----------------------------------------------------------------------------


def fewest(sizes, capacity):
    """Fewest sequences over all orders, each filled first-fit."""
    best = len(sizes)
    for order in set(permutations(sizes)):
        rooms = []
        for size in order:
            at = next((i for i, room in enumerate(rooms) if room >= size), None)
            if at is None:
                rooms.append(capacity - size)
            else:
                rooms[at] -= size
        best = min(best, len(rooms))
    return best


def test_plans_use_the_fewest_sequences():
    rng = random.Random(6)
    for _ in range(150):
        capacity = rng.choice([10, 17, 30])
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 7))]
        plan = packing.complete_bins(dict(Counter(sizes)), capacity)
        assert sorted(x for filling, times in plan for length, n in filling for x in [length] * n * times) == sorted(sizes)
        assert all(packing.tokens_in(filling) <= capacity for filling, _ in plan)
        assert sum(times for _, times in plan) == fewest(sizes, capacity)


@pytest.mark.parametrize(("sequences", "most"), [(20, 20), (100, 103), (400, 412)])
def test_search_beats_best_fit(sequences, most):
    """Three pieces of over a quarter fill each sequence exactly; best-fit needs about a tenth more."""
    rng, counts = random.Random(3), Counter()
    for _ in range(sequences):
        a = rng.randint(1024, 1500)
        b = rng.randint(1024, 2048 - (a - 1024))
        counts.update([a, b, 4096 - a - b])
    plan = packing.complete_bins(counts)
    packed = Counter()
    for filling, times in plan:
        for length, n in filling:
            packed[length] += n * times
    assert packed == counts
    assert sum(times for _, times in plan) <= most < sum(times for _, times in packing.best_fit(counts, 4096))


def test_many_small_pieces_share_a_sequence():
    assert sum(times for _, times in packing.complete_bins({3: 4096})) == 4
    assert sum(times for _, times in packing.complete_bins({1: 9000, 1500: 5, 1400: 5, 1300: 5})) == 8


def test_packed_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "A  b\tc\n\n d e <|endoftext|> f,,g. don't 'S x1y22"), (-4, "word " * 9000), (-3, "repeated id"),
           (-3, "\u0130stanbul. \u0391\u03a3, \ufb01n \u1112\u1161\u11ab e\u0301, \u00c9TE! \u4e2d\u6587. \u212b")]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    rows = packing.pack_documents(docs, TOKENIZER).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and 0 < r["length"] <= 4096
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"]].append((r["start"], r["piece"], np.frombuffer(r["ids"], "<u4").tolist()))
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 4096
    assert len(sequences) <= 1 + -(-sum(r["length"] for r in rows) // 4096)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in docs.collect():
        if doc_id != -3:
            assert [i for *_, ids in sorted(texts[doc_id]) for i in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert sorted(ids for *_, ids in texts[-3]) == sorted([*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in odd if i == -3)
    assert packing.pack_documents(docs.where("false"), TOKENIZER).count() == 0
