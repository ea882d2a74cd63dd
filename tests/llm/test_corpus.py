"""The corpus operators against brute force, round trips and held-out labels.

The texts are made up for the tests: random words, copies and deliberate oddities.
"""

from __future__ import annotations

import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import languages, main_text, mixing, nearest_vectors, packing, quality_rules, quality_votes, simhash, substrings, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, document string, score string, fingerprint string"
OPERATORS = {
    "quality_rules": lambda spark, docs, labels: quality_rules.judge(docs, quality_rules.fit(docs, labels)),
    "simhash": lambda spark, docs, labels: simhash.near_duplicates(spark, docs),
    "substrings": lambda spark, docs, labels: substrings.without_repeats(docs),
    "mixing": lambda spark, docs, labels: mixing.mix(spark, docs),
    "packing": lambda spark, docs, labels: packing.pack(docs).filter("start = 0"),
    "toxicity": lambda spark, docs, labels: toxicity.score(docs, toxicity.fit(spark, docs, labels)),
    "languages": lambda spark, docs, labels: languages.identify(docs, languages.fit(docs)),
    "quality_votes": lambda spark, docs, labels: quality_votes.score(docs, quality_votes.fit(docs, labels)),
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random texts with a shared passage, copies, a long text, nulls, blanks and repeated rows."""
    words = random.Random(5)
    def make(n: int) -> str:
        return " ".join("".join(words.choices("abcdeéß", k=words.randint(1, 7))) for _ in range(n))

    passage = make(70)
    texts = [make(words.randint(1, 200)) for _ in range(40)]
    texts += [f"{make(30)} {passage}\n{make(20)}" for _ in range(12)] + [texts[3]] * 6 + [make(9000), "", " \t\n", None, "?! 12"]
    found = [(i, t, "xy"[i % 2] if i % 7 else None, f"s{i % 3}" if i % 5 else None, "clash", None, "clash") for i, t in enumerate(texts)]
    return [*found, found[2], found[45], (None, texts[44], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in range(50)] + [(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(spark, docs, labels, rows, name):
    """Nulls, blanks, long texts, repeated rows and clashing column names all give one result each; no rows give none."""
    assert OPERATORS[name](spark, docs, labels).count() == len(rows)
    assert OPERATORS[name](spark, docs.filter("false"), labels.filter("false")).count() == 0


def test_repeated_passages_match_brute_force(docs, rows):
    first: dict[tuple, float] = {}
    known = [(float("inf") if i is None else i, (t or "").encode().split()) for i, t, *_ in rows]
    for i, words in known:
        for k in range(len(words) - 49):
            key = tuple(words[k : k + 50])
            first[key] = min(first.get(key, float("inf")), i)
    expected = []
    for i, words in known:
        gone = {p for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for p in range(k, k + 50)}
        expected.append((-1 if i == float("inf") else i, len(words), len(gone), b" ".join(w for p, w in enumerate(words) if p not in gone).decode()))
    found = substrings.without_repeats(docs).select(F.coalesce("document.doc_id", F.lit(-1)), "n_words", "n_removed", "kept_text").collect()
    assert sorted(expected) == sorted(tuple(r) for r in found)
    assert sum(n for _, _, n, _ in expected) > 1000


def test_covering_code_misses_no_pair():
    """Any two fingerprints within four bits meet at an anchor where one of them is at home."""
    random = np.random.default_rng(2)
    values = random.integers(0, 1 << 63, 200, dtype=np.uint64)
    changed = values.copy()
    for row in range(len(values)):
        for bit in random.choice(64, row % 5, replace=False):
            changed[row] ^= np.uint64(1) << np.uint64(bit)
    anchors, owner, home = simhash.visits(values, 2)
    others, other, _ = simhash.visits(changed, 2)
    homes = {(a, i) for a, i, h in zip(anchors.tolist(), owner.tolist(), home.tolist(), strict=True) if h}
    assert {i for _, i in homes & set(zip(others.tolist(), other.tolist(), strict=True))} == set(range(200))


def test_groups_match_brute_force(spark, docs, rows):
    """Fingerprints bit by bit, and groups by comparing every pair of them."""
    lines = ["the old mill stands by the river", "and nobody has lived there since the flood of that year"]
    near = " ".join(lines * 40)
    added = [(1000 + i, f"{near} {'word ' * i}".strip(), None, None, None, None, None) for i in range(6)]
    prints = []
    for i, text, *_ in [*rows, *added]:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append((i, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    group = {p: p for _, p in prints}

    def top(p: int) -> int:
        return p if group[p] == p else top(group[p])

    for a, b in combinations(group, 2):
        if (a ^ b).bit_count() <= 4:
            group[top(a)] = top(b)
    smallest: dict = {}
    for i, p in prints:
        smallest[top(p)] = min(smallest.get(top(p), float("inf")), float("inf") if i is None else i)
    expected = Counter((i, p, smallest[top(p)]) for i, p in prints)
    found = simhash.near_duplicates(spark, docs.union(spark.createDataFrame(added, SCHEMA))).select("document.doc_id", "fingerprint", "component_id").collect()
    assert Counter((i, p % (1 << 64), c) for i, p, c in found) == expected
    assert len({top(p) for p in group}) < len(group)


def test_quality_counts_match_brute_force(spark, rows, docs, labels):
    odd = [(2000, "# a|b\n\n# a|b\n \n \n# a|b \u3000é"), (2001, "x y z x y z x y z x y z"), (2002, "one two three four five " * 2 + "six"), (2003, "a\x0bb\rc " * 9)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    expected = Counter()
    for i, text, *_ in [*rows, *odd]:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({p for k, w in enumerate(windows) if often[w] > 1 for p in range(k, k + 5)})
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        expected[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed] += 1
    judged = quality_rules.judge(table, quality_rules.fit(table, labels))
    found = judged.select("document.doc_id", *quality_rules.COUNTS, "base_failed").collect()
    assert Counter(tuple(r) for r in found) == expected
    assert judged.filter("base_failed and kept").count() == 0


def test_mix_meets_its_targets(spark, docs):
    mixed = mixing.mix(spark, docs)
    found = mixed.groupBy("document.source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size"), F.max("size").alias("longest")).collect()
    assert all(abs(r["taken"] - r["target"]) <= r["longest"] / 2 + 1 and r["target"] <= 3 * r["size"] + 1e-6 for r in found)
    assert mixed.filter("taken % greatest(size, 1) > 0").count() == 0
    assert mixed.filter("taken > 3 * size").count() == 0
    assert sum(r["target"] for r in found) == pytest.approx(sum(r["size"] for r in found))
    words = mixing.mixed_documents(mixed).agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == sum(r["taken"] for r in found)


def brute_force_targets(sizes: dict, weights=(5, 2, 1)) -> dict:
    """Targets by filling up the sources that reach their limit, again and again."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full: dict = {}
    while True:
        rest, share = sum(sizes.values()) - sum(full.values()), sum(w for s, w in weight.items() if s not in full)
        target = full | {s: rest * w / share for s, w in weight.items() if s not in full}
        over = {s: 3 * sizes[s] for s in target if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_match_brute_force(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 5, None: 300}, {"a": 7}, {"b": 100, "é": 1, "Z": 40, "": 3, None: 0}, {str(i): i * i for i in range(12)}):
        found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1)).collect()
        assert {r["source"]: r["target"] for r in found} == pytest.approx(brute_force_targets(sizes))


@pytest.mark.parametrize(("total", "quota", "room"), [(20, 8, 10), (7, 7, 3), (9, 0, 4), (50, 3, 49), (400, 90, 200), (1, 1, 1), (0, 0, 0)])
def test_draws_follow_the_hypergeometric_distribution(spark, total, quota, room):
    levels = 20_000
    drawn = mixing.hypergeometric(F.lit(total), F.lit(quota), F.lit(room), (F.col("id") + 0.5) / levels)
    found = {r[0]: r[1] / levels for r in spark.range(levels).select(drawn.alias("n")).groupBy("n").count().collect()}
    expected = {n: math.comb(quota, n) * math.comb(total - quota, room - n) / math.comb(total, room) for n in range(max(0, quota + room - total), min(quota, room) + 1)}
    assert found.keys() <= expected.keys() and all(abs(found.get(n, 0) - p) < 2 / levels for n, p in expected.items())


def test_splitting_many_blocks_adds_up(spark):
    """Hundreds of millions of blocks are split without visiting each."""
    blocks = [(0, 200_000_000), (1, 3), (2, 41_000_000)]
    found = mixing.shard_quotas(spark.createDataFrame(blocks, "source_no int, blocks long"), 5).collect()
    assert all(sum(r["quota"] for r in found if r["source_no"] == s) == n for s, n in blocks)
    sizes = [sum(r["quota"] for r in found if r["shard"] == shard) for shard in range(5)]
    assert max(sizes) - min(sizes) <= 3 and all(abs(r["quota"] - 40_000_000) < 40_000 for r in found if r["source_no"] == 0)


def test_counting_a_shards_terms_takes_little_memory():
    """An executor runs several workers, each with the tokens of a shard."""
    chance = np.random.default_rng(5)
    documents = [np.minimum(chance.zipf(1.3, 500), 50_000).astype("<u4") for _ in range(2000)]
    corpus = packing.Corpus(np.full(50_001, 7), 2000, 500.0)
    tracemalloc.start()
    packing.Index(documents, corpus)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 * 2000 * 500


def test_white_space_at_the_end_of_a_text_needs_no_second_encoder():
    tokenizer = packing.default_tokenizer()
    tokenizer.encode("word" + " " * 3_000_000)
    assert tokenizer.full is None


def test_packing_is_a_round_trip(docs, rows):
    pieces = packing.pack(docs.filter("doc_id not in (2, 45)"), window=64).toPandas()
    pieces["doc_id"] = [d["doc_id"] for d in pieces["document"]]
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert all(n == 64 or n & (n - 1) == 0 for n in lengths) and lengths.max() <= 64
    tokenizer, texts = packing.default_tokenizer(), {i: t for i, t, *_ in rows if i is not None}
    for doc_id, own in pieces.dropna(subset=["doc_id"]).sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4")
        assert ids.tolist() == [*tokenizer.encode(texts[doc_id] or "").tolist(), packing.END]


def test_related_documents_share_a_shard(spark, monkeypatch):
    """Documents about one of 20 subjects meet, wherever they stand in the table and whatever their ids."""
    words = random.Random(8)
    subjects = [["".join(words.choices("bcdfglmnrst", k=3)) for _ in range(6)] for _ in range(20)]
    texts = [" ".join(words.choices(subjects[i % 20], k=40) + words.choices(["and", "the", "of", "to"], k=40)) for i in range(400)]
    monkeypatch.setattr(packing, "SHARD_BYTES", sum(map(len, texts)) // 10)
    found = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), window=256).filter("start = 0")
    shards = found.groupBy((F.col("document.doc_id") % 20).alias("subject"), F.shiftright("sequence_id", 32).alias("shard")).count()
    largest = shards.groupBy("subject").agg(F.max("count").alias("n")).agg(F.sum("n")).first()[0]
    assert found.count() == 400 and largest > 240


def test_copies_are_spread_over_the_shards(spark, monkeypatch):
    texts = ["one text that stands here again and again"] * 600 + [f"{i % 9} number {i} of {i * i}" for i in range(900)]
    monkeypatch.setattr(packing, "SHARD_BYTES", sum(map(len, texts)) // 6)
    found = packing.pack(spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string"), window=64).filter("start = 0")
    shards = found.groupBy(F.shiftright("sequence_id", 32)).agg(F.count("*").alias("n"), F.sum((F.col("doc_tokens") == len(packing.default_tokenizer().encode(texts[0])) + 1).cast("int")).alias("copies")).collect()
    assert sum(r["n"] for r in shards) == 1500 and len(shards) >= 5
    assert max(r["copies"] for r in shards) < 300


def test_token_ids_match_the_vocabulary_file():
    """Also where a text spells out the special token, or mixes white space, scripts and marks."""
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("", "a<|endoftext|> b", " \t\n x  y\r\n\r\nz ", "don't WE'LL 12345", "\x00\x1c\u3000é\u0301 \U0001f600", "x" * 3000, " " * 1_000_000 + "a"):
        assert packing.default_tokenizer().encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_nearest_vectors_match_brute_force(spark):
    """Random vectors with copies of one, and rows that take no part."""
    random = np.random.default_rng(4)
    vectors = random.standard_normal((300, 8))
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, vectors[0].tolist()), (900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    found = nearest_vectors.search(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), every=10, count=5).toPandas()
    for query, own in found.sort_values("rank").groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        expected = sorted((d, i) for i, d in enumerate(distance) if i != query)[:5]
        assert own["vec_id"].tolist() == [i for _, i in expected]
    assert found["query_id"].nunique() == 30


def test_copies_of_a_vector_are_split_over_cells(spark, monkeypatch):
    vectors = np.random.default_rng(6).standard_normal((900, 8))
    vectors[:600] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    kept, checkpoint = [], type(table).checkpoint
    monkeypatch.setattr(type(table), "checkpoint", lambda self: kept.append(checkpoint(self)) or kept[-1])
    monkeypatch.setattr(nearest_vectors, "CELL_ROWS", 100)
    found = nearest_vectors.search(spark, table, every=300, count=3).orderBy("query_id", "rank").collect()
    cells = next(t for t in kept if "cell" in t.columns).groupBy("cell").count()
    assert cells.agg(F.max("count")).first()[0] < 300
    assert [r["vec_id"] for r in found if r["query_id"] < 600] == [1, 2, 3, 0, 1, 2]


def test_classifiers_on_held_out_documents(spark):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    voted = quality_votes.score(docs, quality_votes.fit(docs, labels.filter(~held)), carry=["doc_id"]).select("document.doc_id", "score")
    right = voted.join(labels.filter(held), "doc_id").agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97
    apart = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    named = languages.identify(docs, languages.fit(docs.filter(~apart)), ["doc_id", "lang"]).select("document.*", "lang_pred")
    assert named.filter(apart & F.col("lang").isNotNull() & (F.col("lang_pred") != "und")).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99
    toxic = toxicity.score(docs, toxicity.fit(spark, docs, labels.filter(~held)), ["doc_id"]).select("document.doc_id", "score")
    found = toxic.join(labels.filter(held), "doc_id").groupBy("toxic").agg(F.avg((F.col("score") >= 0.7).cast("int")).alias("share")).collect()
    shares = {r["toxic"]: r["share"] for r in found}
    assert shares[1] > 0.75 and shares[0] < 0.01


def test_main_text_of_a_page(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <article><h1>A &amp; B</h1><p>First   line<br>goes <b>on</b> for a while, as the words of an article do.<p>Second.</article>
    <div class="comments"><p>I was here first!</p></div><footer>&copy; all</footer></body></html>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (3, "u", "")], "page_id long, url string, html string")
    found = main_text.main_text(rows).select("document.page_id", "text").orderBy("page_id").collect()
    assert [r["text"] for r in found] == ["A & B\nFirst line goes on for a while, as the words of an article do.\nSecond.", "", "", ""]


@pytest.mark.parametrize(
    "tail",
    [
        "<p " + " ".join(f'a{i}="{i}"' for i in range(20_000)) + " b='",
        "<div>" * 100_000 + "</p>" * 100_000,
        "<li><ul>" + "<div>" * 50_000 + "<li></li>" * 50_000,
        "</x" * 50_000,
    ],
)
def test_broken_pages_take_no_longer_than_others(tail):
    """Pages cut off within a tag, deep nesting and stray end tags."""
    words = "The words of an article, which go on for a while and say something about the weather in the hills."
    model, start = main_text.train(main_text.pages()), time.perf_counter()
    found = main_text.extract(f"<body><article><p title='a > b'>{words}</p><p>{words}</p></article>{tail}", model)
    assert found == f"{words}\n{words}" and time.perf_counter() - start < 30


@pytest.mark.parametrize("odd", ["<svg-icon name='x'></svg-icon>", "<button-group>", "<svg/>", "<svg width='1' />", "<button>", "<svg>", "<button><button>x</button>", "<svg><svg></svg>x</svg>", "<script>'<svg>'</script>"])
def test_odd_elements_leave_the_article_whole(odd):
    """Also where a later element of the same kind has an end tag."""
    words = "The words of an article, which go on for a while and say something about <math><mi>x</mi></math> squared."
    page = f"<body><article><p>{words}</p>{odd}<p>{words}</p><svg><text>no</text></svg><button>no</button><p>{words}</p></article></body>"
    plain = words.replace("<math><mi>x</mi></math>", "x")
    assert main_text.extract(page, main_text.train(main_text.pages())) == "\n".join([plain] * 3)


def test_a_dense_group_of_near_fingerprints_takes_little_memory():
    near = np.array(sorted({1 << i | 1 << j | 1 << k for i in range(24) for j in range(24) for k in range(24)}), np.uint64)[:2300]
    tracemalloc.start()
    nodes, links = simhash.links_at_anchors(np.zeros(len(near), np.int64), near, np.ones(len(near), bool), 4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert nodes.tolist() == near.tolist() and set(links.tolist()) == {int(near[0])}
    assert most < 40 << 20
