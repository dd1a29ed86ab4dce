"""Mixtures, conversation repair and spelling variants on small made-up rows."""

import hashlib
import heapq
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import mixing, repair, spelling

DOCS = "doc_id long, source string, text string"


# Mixtures -----------------------------------------------------------------------


def mixed(spark, rows, shards=3, **options):
    docs = spark.createDataFrame(rows, DOCS)
    return mixing.mix_sources(docs, mixing.words_in(F.col("text")), shards, **options)


def some_documents(n=400):
    """Made-up documents of three sources, one of them with most of the words, and a null source."""
    draw = random.Random(5)
    names = ["a", "b", "b", "b", "b", "c", None]
    return [(i, draw.choice(names), " ".join(["w"] * draw.randint(0, 60))) for i in range(n)]


def test_each_source_gives_its_target(spark):
    rows = mixed(spark, some_documents(), block_words=50).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(r["text"].split())
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += sum(d["words"] for d in r["draws"])
        targets[r["source"]] = r["target"]
        assert all(0 < d["words"] <= r["size"] and 0 <= d["shard"] < 3 for d in r["draws"]) and len(r["draws"]) <= 3
    assert len(rows) == 400 and sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for name, target in targets.items():
        assert abs(taken[name] - target) <= 1 and target <= 3 * sizes[name]
    assert {r["source"]: r["source_size"] for r in rows} == dict(sizes)


def test_targets_are_shared_again_when_sources_are_full():
    assert mixing.share_out([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    assert mixing.share_out([10, 300, 290], [3, 1, 2], 3) == pytest.approx([30, 190, 380])
    assert mixing.share_out([0, 5], [1, 1], 3) == [0, 5]
    assert mixing.share_out([0, 0], [1, 1], 3) == [0, 0]


def test_quotas_are_kept_and_follow_the_law():
    """Over many seeds, the mean and variance of a cell are those of the hypergeometric law."""
    blocks = [60, 30, 10]
    found = np.array([mixing.split_quotas(blocks, 4, seed) for seed in range(2000)])
    assert (found.sum(axis=1) == blocks).all() and (found.sum(axis=2) == 25).all()
    first = found[:, 1, 0]
    assert first.mean() == pytest.approx(15, abs=0.2)
    assert first.var() == pytest.approx(25 * 0.6 * 0.4 * 75 / 99, rel=0.15)


def test_a_mixture_is_the_same_again_and_its_shards_are_even(spark):
    once = {r["doc_id"]: r["draws"] for r in mixed(spark, some_documents(), block_words=40).collect()}
    docs = some_documents()
    random.Random(1).shuffle(docs)
    assert {r["doc_id"]: r["draws"] for r in mixed(spark, docs, block_words=40).collect()} == once
    words = Counter()
    for draws in once.values():
        for d in draws:
            words[d["shard"]] += d["words"]
    assert max(words.values()) < 1.3 * min(words.values())


def test_a_written_mixture_holds_every_copy(spark, scratch):
    found = mixed(spark, some_documents(100), block_words=40)
    mixing.write_mixture(found, f"{scratch}/mixture", files=2)
    wanted = Counter((r["doc_id"], d["copy"], d["shard"], d["words"]) for r in found.collect() for d in r["draws"])
    written = spark.read.parquet(f"{scratch}/mixture").collect()
    assert Counter((r["doc_id"], r["copy"], r["shard"], len(r["text"].split())) for r in written) == wanted


def test_odd_documents_are_mixed(spark):
    odd = [(None, None, None), (1, "", ""), (1, "", "one two"), (1, "", "one two"), (2, None, "three")]
    rows = mixed(spark, odd).collect()
    assert len(rows) == 5 and sum(sum(d["words"] for d in r["draws"]) for r in rows) == 5
    assert mixed(spark, []).collect() == []
    assert all(r["draws"] == [] for r in mixed(spark, [(1, "a", None)]).collect())
    clash = spark.createDataFrame([("k", "a", 3, 9, 9)], "doc_id string, source string, size int, _start int, _facts int")
    row = mixing.mix_sources(clash, F.col("size"), 2).first()
    assert (row["size"], row["_start"], row["_facts"], row["draws"][0]["words"]) == (3, 9, 9, 3)


# Conversation repair --------------------------------------------------------------

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def cheapest(rows):
    """(cost, edits, turns) of the best repair of (role, text, fault), by trying all in order of cost."""
    open_, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, turns = heapq.heappop(open_)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, turns
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in ("user", "assistant"):
            if (last, role[0]) in FOLLOWS:
                heapq.heappush(open_, (cost + 2, edits + "I", at, role[0], (*turns, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(open_, (cost + 3, edits + "D", at + 1, last, turns))
            if fault in ("blank", "duplicate"):
                continue
            more = fault == "truncated"
            if (last, role[:1]) in FOLLOWS:
                heapq.heappush(open_, (cost + more, edits + "K", at + 1, role[0], (*turns, (role, text))))
            for other in ("user", "assistant"):
                if (last, other[0]) in FOLLOWS:
                    heapq.heappush(open_, (cost + 2 + more, edits + "R", at + 1, other[0], (*turns, (other, text))))


def faults(turns):
    """Each of the (turn, role, text) in order with its first fault."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    seen, out = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def made_up_turns():
    """Turns invented for the test: wrong orders, repeats, blanks, missing numbers, nulls and a long conversation."""
    draw, out = random.Random(3), {}
    for conv in range(60):
        n = 1500 if conv == 7 else draw.randint(1, 9)
        roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
        texts = ["Yes.", "No!", "Why?", "so it", "", " \n", None, *[f"Line {i}." for i in range(n)]]
        out[conv] = [(draw.choice([None, *range(2 * n)]), draw.choice(roles), draw.choice(texts)) for _ in range(n)]
    return out


def test_repairs_are_the_cheapest(spark):
    made = made_up_turns()
    rows = [(conv, *turn) for conv, turns in made.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    repaired, findings = repair.repair_conversations(turns)
    digests = {r["conv_id"]: r["sha256"] for r in repair.conversation_digests(repaired).collect()}
    left: dict[int, list] = {}
    for r in repaired.orderBy("row", "part").collect():
        left.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    found = {r["conv_id"]: r for r in findings.collect()}
    assert found.keys() == made.keys()
    for conv, turns in made.items():
        judged, r = faults(turns), found[conv]
        cost, edits, kept = cheapest(judged)
        assert (r["cost"], r["audit"]) == (cost, edits)
        assert tuple(left.get(conv, ())) == kept
        assert [r["blank"], r["duplicate"], r["truncated"]] == [sum(f == name for *_, f in judged) for name in ("blank", "duplicate", "truncated")]
        numbers = {t for t, *_ in turns if t is not None}
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r["illegal"] == sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(judged, judged[1:], strict=False))
        if kept:
            assert digests[conv] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
        else:
            assert conv not in digests


def test_empty_conversation_tables(spark):
    repaired, findings = repair.repair_conversations(spark.createDataFrame([], "conv_id string, turn int, role string, text string, row int"))
    assert repaired.count() == findings.count() == repair.conversation_digests(repaired).count() == 0


# Spelling variants -----------------------------------------------------------------


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts, least_letters=5, least_count=3):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    around = {w: [v for v in words if near(w, v)] for w in words}
    forms = {w: min(around[w], key=lambda v: (-words[v], v)) for w in words if around[w]}
    forms = {w: v for w, v in forms.items() if words[v] >= 2 * words[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    return {w: (w, n, len(around[w]), forms.get(w), words.get(forms.get(w)), root(w)) for w, n in words.items()}


@pytest.mark.parametrize("cell", [20, 25_000])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    draw = random.Random(11)
    words = ["".join(draw.choices("abceéÉ", k=draw.randint(4, 7))) for _ in range(150)]
    words += [w[:i] + draw.choice("abcx") + w[i + draw.randint(0, 1) :] for w in words for i in (1, 4)]
    texts = [" ".join(draw.choices(words, weights=[1 + 2000 // (i + 1) for i in range(len(words))], k=300)) for _ in range(30)]
    texts += [None, "", "日本語 x", "Aaaaab-AAAAAB×aaaaab ÷ ", "b" * 3000 + " " + "b" * 2999 + "c " + "b" * 3000, ("b" * 3000 + " " + "b" * 2999 + "c ") * 3]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = spelling.spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert {r["word"]: tuple(r) for r in found} == variants(texts)
    assert any(r["form"] and r["root"] != r["form"] for r in found)


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("one two",)], "text string")).collect() == []
