"""Sharding, vector search, chat, archive and page operators against plain versions."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from larder.llm import archives, chat, pages, search, sharding
from larder.llm.shared import components

from ..conftest import data_dir

TURNS = "conv_id long, turn long, role string, text string"

# --- shared -----------------------------------------------------------------------------


def test_components_of_chains_and_stars(spark):
    rng = random.Random(8)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 240)] + [(7, 7), (3, 300), (300, 2)]
    pairs += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    parent = {n: n for p in pairs for n in p}
    for _ in parent:
        for a, b in pairs:
            parent[a] = parent[b] = min(parent[a], parent[b])
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    assert found == {n: root for n, root in parent.items() if n in linked}


# --- sharding ---------------------------------------------------------------------------


@pytest.mark.parametrize("shards", [1, 5, 24, 60])
def test_keys_move_only_into_the_new_shard(spark, shards):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"))
    found = sharding.assign_shards(rows, "doc_id", shards).collect()
    assert len(found) == 20_000
    assert all(r["grown_shard"] in (r["shard"], shards) for r in found)
    moved = sum(r["grown_shard"] != r["shard"] for r in found)
    assert abs(moved - 20_000 / (shards + 1)) < 6 * math.sqrt(20_000 / (shards + 1))
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(shards))
    for own in slots.values():
        assert sorted(own) == list(range(len(own)))
        assert abs(len(own) - 20_000 / shards) < 6 * math.sqrt(20_000 / shards)


def plain_shard(key, shards):
    """Jump by jump from shard 0; the draw for a jump is the engine's 64-bit hash of key and shard."""
    shard = ahead = 0
    while ahead < shards:
        shard = ahead
        state = hashed(shard, hashed(key, 42))
        ahead = int((shard + 1) / (((state >> 11) + 1) / (1 << 53)))
    return shard


def hashed(value, seed):
    """Spark's xxhash64 of a long: XXH64 of its eight little-endian bytes."""
    return xxhash.xxh64_intdigest(value.to_bytes(8, "little", signed=True), seed)


@pytest.mark.parametrize("shards", [1, 7, 24, 25, 300])
def test_shards_equal_plain_jumps(spark, shards):
    keys = [*range(-50, 2_000), 1 << 62, -(1 << 63)]
    rows = spark.createDataFrame([(k,) for k in keys], "key long")
    found = {r["key"]: r["shard"] for r in rows.select("key", sharding.shard_of(F.col("key"), shards).alias("shard")).collect()}
    assert found == {key: plain_shard(key, shards) for key in keys}


def test_more_jumps_than_usual_give_the_same_shards(spark, monkeypatch):
    rows = spark.range(3_000)
    whole = rows.select(sharding.shard_of(F.col("id"), 20)).collect()
    monkeypatch.setattr(sharding, "USUAL_JUMPS", 2)
    assert rows.select(sharding.shard_of(F.col("id"), 20)).collect() == whole


def test_null_and_repeated_keys_get_slots(spark, scratch):
    rows = spark.createDataFrame([(None, "x"), (None, "y"), (1, "a"), (1, "a"), (1, "b")], "doc_id long, slot_name string")
    found = sharding.assign_shards(rows, "doc_id", 3, ["slot_name"])
    own = defaultdict(list)
    for r in found.collect():
        own[r["shard"]].append(r["slot"])
    assert sum(map(len, own.values())) == 5 and all(sorted(s) == list(range(len(s))) for s in own.values())
    sharding.write_shards(found, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 5
    assert sharding.assign_shards(rows.where("false"), "doc_id", 3).count() == 0


# --- vector search ----------------------------------------------------------------------


def best_products(rows, is_query, k, scale=256.0):
    fine = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for query, vector in fine:
        if is_query(query):
            scores = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), i) for i, other in fine if i != query)
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_top_products_match_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(search, "BUCKET", 64)
    monkeypatch.setattr(search, "SEEDS", 40)
    monkeypatch.setattr(search, "QUERY_BLOCK", 20)
    rng = random.Random(9)
    middles = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = []
    for i in range(700):
        length = math.exp(rng.gauss(0, spread))
        rows.append((i, [length * (x + rng.gauss(0, 0.2)) for x in rng.choice(middles)]))
    rows += [(1000 + i, rows[3][1]) for i in range(30)]
    rows += [(2000, None), (2010, [float("nan")] * 12), (2020, [None, *[0.5] * 11]), (2030, [float("inf")] * 12), (2040, [0.0] * 12), (2050, [1.0, -1.0])]
    found = search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=5)
    assert sorted(tuple(r) for r in found.collect()) == best_products(rows, lambda i: i % 10 == 0, 5)


def test_search_of_given_vectors_and_of_few(spark):
    vectors = spark.read.parquet(f"{data_dir('sf0.001')}/embeddings.parquet")
    rows = [(r["vec_id"], [float(x) for x in r["embedding"]]) for r in vectors.collect()]
    found = search.top_products(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r) for r in found.collect()) == best_products(rows, lambda i: i % 50 == 0, 5)
    assert search.top_products(vectors.where("false"), F.col("vec_id") % 50 == 0).count() == 0
    assert search.top_products(vectors.where("vec_id = 0"), F.col("vec_id") % 50 == 0).count() == 0
    huge = spark.createDataFrame([(0, [1e30]), (1, [1e30]), (2, [3.0])], "vec_id long, embedding array<double>")
    assert [r["vec_id"] for r in search.top_products(huge, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 2]


# --- chat -------------------------------------------------------------------------------


def test_only_maximal_conversations_are_rendered(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART", 4)
    rng = random.Random(10)
    logs = {}  # made-up chats
    for i in range(0, 60, 3):
        turns = [(rng.choice(["user", "assistant", None]), rng.choice(["yes", "no", "a <|im_end|> b", "", None])) for _ in range(rng.randint(1, 11))]
        logs[i], logs[i + 1] = turns, turns[: rng.randint(1, len(turns))]
        logs[i + 2] = turns[:-1] + [("user", "another end")]
    rows = [(i, t, *turn) for i, turns in logs.items() for t, turn in enumerate(turns)]
    found = chat.render_conversations(spark.createDataFrame(rows + rows[:9], TURNS)).collect()
    kept = {i: t for i, t in logs.items() if not any(len(o) > len(t) and o[: len(t)] == t or o == t and k < i for k, o in logs.items())}
    texts = defaultdict(str)
    for r in sorted(found, key=lambda r: (r["conv_id"], r["part"])):
        texts[r["conv_id"]] += r["text"]
        assert r["turns"] == len(logs[r["conv_id"]]) and r["copies"] == sum(t == logs[r["conv_id"]] for t in logs.values())
    plain = {i: "".join(f"<|im_start|>{a or 'unknown'}\n{(b or '').replace('<|im_end|>', '< |im_end|>')}<|im_end|>\n" for a, b in t) for i, t in kept.items()}
    assert texts == plain


def test_odd_turns_and_no_turns(spark):
    rows = [(1, None, "user", "no number"), (1, 0, "user", "a"), (2, 7, None, None), (2, 7, "user", "same number")]
    found = {r["conv_id"]: r["turns"] for r in chat.render_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {1: 2, 2: 2}
    assert chat.render_conversations(spark.createDataFrame([], TURNS)).count() == 0


# --- archives ---------------------------------------------------------------------------


def test_archives_give_back_every_page(spark, scratch):
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 40\r\n\r\n"
    html = [None, "", "é" * 60, "short", "short", "x" * 100, "x" * 99, "x" * 99, f"<p>{record}</p>\r\n\r\n{record * 5}", record + "y" * 300, "x" * 70_000]
    rows = [(i, f"http://a.example/{i}\r\nX: y", h) for i, h in enumerate(html * 3)] + [(None, None, "x" * 100), (4, None, "é" * 60), (2, "again", "é" * 60)]
    path = f"{scratch}/archives"
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    first = {}
    for i, _, h in rows:
        if i is not None and len((h or "").encode()) >= 100:
            first[h] = min(i, first.get(h, i))
    wanted = Counter()
    for i, _, h in rows:
        again = h in first and first[h] != i
        digest = hashlib.sha256((h or "").encode()).hexdigest()
        wanted["revisit" if again else "response", f"<urn:page:{'' if i is None else i}>", f"<urn:page:{first[h]}>" if again else None, digest, len((h or "").encode()), b"" if again else (h or "").encode()] += 1
    for size in (150, 4_000, archives.RANGE):
        found = archives.read_archives(spark, path, size).collect()
        assert wanted == Counter((r["type"], r["record"], r["refers_to"], r["digest"].partition(":")[2], r["full_bytes"], bytes(r["payload"])) for r in found)


@pytest.mark.parametrize("first", [True, False])
def test_headers_of_any_length(spark, scratch, first):
    urls = ["http://a.example/" + "u" * 100_000, *[f"http://a.example/{i}" for i in range(32)]]
    rows = [(i, url, f"page {i} " * 50) for i, url in enumerate(urls if first else urls[1:17] + urls[:1] + urls[17:])]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{scratch}/long")
    for size in (1_000, 50_000, archives.RANGE):
        found = archives.read_archives(spark, f"{scratch}/long", size).collect()
        assert sorted((r["uri"], bytes(r["payload"]).decode()) for r in found) == sorted((url, html) for _, url, html in rows)


def test_many_ranges_are_read_by_many_tasks(spark, scratch):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("page " * 60), "id").alias("html"))
    archives.write_archives(pages, f"{scratch}/many")
    found = archives.read_archives(spark, f"{scratch}/many", 5_000).groupBy(F.spark_partition_id()).count().collect()
    assert len(found) > 10 and sum(r["count"] for r in found) == 400


def test_no_pages_leave_readable_archives(spark, scratch):
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert archives.read_archives(spark, f"{scratch}/none").count() == 0


# --- pages ------------------------------------------------------------------------------


def test_marginals_match_sums_over_all_states():
    model = pages.default_model()
    elements, _ = pages.parse("<body><div class=nav><p>a</div><article><h1>b</h1><p>c <a href=x>d</a></p></article><ul><li>e<li>f</ul></body>")
    own = pages.traits(elements)
    sums = [[0.0, 0.0] for _ in elements]
    for states in range(0, 1 << len(elements), 2):
        chance = 1.0
        for i, element in enumerate(elements):
            state = states >> i & 1
            chance *= math.exp(sum(model.weights[t][state] for t in own[i] if t in model.weights))
            if i:
                chance *= model.tie[states >> element.parent & 1][state]
        for i in range(len(elements)):
            sums[i][states >> i & 1] += chance
    assert model.marginals(elements) == pytest.approx([main / (rest + main) for rest, main in sums])


#: Made-up pages with their articles; none is among the pages the model learns from.
UNSEEN = [
    (
        "<body><nav><a href=/>Home</a></nav><div class='cookie notice'>Cookies, please.</div><article><h1>Snow &amp; ice</h1>"
        "<p>It is\n  cold&nbsp;today.<br>Very.<p>Stay in.<script>var a='<p>no</p>';</script></article><footer>&copy; us</footer>",
        "Snow & ice\nIt is cold today. Very.\nStay in.",
    ),
    (
        "<div id=header><p>My page</p></div><div class=content><h1>Trains</h1><p>They run on <b>rails</b>, mostly.</p><!-- <p>old</p> -->"
        "<ul><li>Fast<li>Slow</ul></div><div class=comments><div class=comment><p>I like trains a lot.</p></div></div>",
        "Trains\nThey run on rails, mostly.\nFast\nSlow",
    ),
    ("", ""),
    (None, ""),
    ("<nav><a href=1>only a menu</a></nav>", ""),
    ("<article><p>never closed &am", "never closed &am"),
    *[
        (f"<body><header>{icon}<a href=/>Home</a></header><article><h1>Snow</h1><p>It is cold.</p></article><footer>us</footer>", "Snow\nIt is cold.")
        for icon in ["<svg class='icon' />", "<svg/>", '<svg width="9"/>', "<svg><path d=''>", "<svg a=b/><title>x</title></svg>",
                     "<button class=menu>Menu", "<select><option>English<option>German", "<button><span class=text>Menu</span></button>"]
    ],
    ("<article><p>Press <button class=go>Go</button> to <b>start</b>.</p><p>Wait.</p></article>", "Press\nto start.\nWait."),
    ("<article><h1>Snow</h1><button>Share<p>It is cold.</p></article>", "Snow\nIt is cold."),
    ("<article><p>It is cold.</p><button><div>Copy</div></button><p>Stay in.</p></article>", "It is cold.\nStay in."),
    ("<nav><a href=/>Home</a></nav><main><h1>Bees</h1><p>Bees fly far.</p><form><p>Sign up for our letter.</p><input></form></main>", "Bees\nBees fly far."),
    ("<article><h1>Bees</h1><p>Bees fly far.</p><div class=advertisement>Buy honey now.</div><p>They dance.</p></article>", "Bees\nBees fly far.\nThey dance."),
    ("<article><h1>Snow</h1><svg/><p>It is cold.</p><select><option>1<option>2</select><p>Stay in.</p></article>", "Snow\nIt is cold.\nStay in."),
]


def test_articles_of_unseen_pages(spark):
    rows = [(i, None, page) for i, (page, _) in enumerate(UNSEEN)]
    found = pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in found] == [text for _, text in UNSEEN]


def test_most_labelled_pages_are_learned_from_the_others():
    labelled = pages.files("larder.llm").joinpath("labelled_pages.html").read_text(encoding="utf-8").split('<hr class="page">')
    right = 0
    for i, page in enumerate(labelled):
        elements, blocks = pages.parse(page)
        main: list[bool] = []
        for e in elements:
            main.append(not e.control and (e.label if e.label is not None else e.parent >= 0 and main[e.parent]))
        lines = (" ".join("".join(text for number, text in block if main[number]).split()) for block in blocks)
        right += pages.PageModel(labelled[:i] + labelled[i + 1 :]).article(page) == "\n".join(line for line in lines if line)
    assert right >= 0.75 * len(labelled)


def test_deep_and_broken_pages_end():
    model = pages.default_model()
    assert model.article("<article>" * 30_000 + "deep") == "deep"
    assert model.article('<p "' * 20_000 + "<" * 1000 + "</" * 1000) == ""
    assert model.article("<article>" + "<svg><button><select><option>" * 10_000 + "</select><p>deep") == "deep"
