"""Common lines, shared first turns and spelling variants against brute force.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import common_lines, spelling
from ledgerline.llm.queries import conversation_starts


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 50_000, dtype=np.uint64)
    shard = common_lines.Shard.of(np.concatenate([keys, keys[:100]]), np.arange(50_100) + 1)
    assert sorted(shard.slots.slots(keys)) == list(range(50_000))
    assert shard.counts(keys).tolist() == [i + 1 + (50_001 + i if i < 100 else 0) for i in range(50_000)]
    assert not shard.counts(keys + np.uint64(1)).any()
    assert sum(len(level) for level in shard.slots.levels) < 50_000


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    """Texts of some common lines in varied case and padding, own lines, blank lines, nulls and copies."""
    chance = random.Random(3)
    common = [f"Shared line {i} of é text" for i in range(12)]
    rows = []
    for i in range(120):
        lines = [chance.choice([c, c.upper().replace("É", "é"), f"\t{c} \r", f"own {i} {k}", "", "  "]) for k, c in enumerate(chance.sample(common, chance.randint(0, 6)))]
        rows.append((i, "\n".join(lines), "clash", "clash", None))
    rows += [(200 + i, "a copy\nof a text", None, None, None) for i in range(9)]  # one too few
    return [*rows, rows[0], (300, None, "x", None, None), (301, "", None, None, None), (None, "\n \n", None, None, None), (302, "w\n" * 20_000, None, None, None)]


def test_common_lines_match_brute_force(spark, pages):
    def key(line: str) -> bytes:
        return line.encode().strip(b" \t\n\v\f\r").lower()

    held = Counter(k for _, text, *_ in pages for k in {key(line) for line in (text or "").split("\n")} if k)
    expected = []
    for doc_id, text, *_ in pages:
        lines = (text or "").split("\n")
        kept = [line for line in lines if held[key(line)] < 10]
        expected.append((-1 if doc_id is None else doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    docs = spark.createDataFrame(pages, "doc_id long, text string, document string, chunk string, kept_text string").repartition(3)
    found = common_lines.without_common_lines(docs).collect()
    assert sorted((-1 if r["document"]["doc_id"] is None else r["document"]["doc_id"], r["n_lines"], r["n_dropped"], r["kept_text"]) for r in found) == sorted(expected)
    assert sum(n for _, _, n, _ in expected) > 100
    assert common_lines.without_common_lines(docs.filter("false")).count() == 0


def test_several_shards_and_chunks_give_the_same(spark, pages, monkeypatch):
    docs = spark.createDataFrame([p[:2] for p in pages], "doc_id long, text string")
    whole = sorted(map(str, common_lines.without_common_lines(docs).collect()))
    monkeypatch.setattr(common_lines, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(common_lines, "SHARD_LINES", 50)
    assert sorted(map(str, common_lines.without_common_lines(docs).collect())) == whole


def brute_force_tree(turns: list[tuple], ids: list[int]) -> set[tuple]:
    own = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((r, t) for _, _, r, t in sorted(own[c])) for c in {*own, *ids}}
    members = defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(n for n, _ in below) or 1, saved + sum(s for _, s in below))
    ends = {node: ",".join(str(c) for c in sorted(m) if len(paths[c]) == len(node)) for node, m in members.items()}
    return {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node], hashlib.sha256(ends[node].encode()).hexdigest())
        for node, m in members.items()
    }


def test_conversation_tree_matches_brute_force(spark):
    """Copies, a long conversation, branches off its middle, ties, nulls, repeated rows and ids without turns."""
    chance = random.Random(9)
    turns = [(1, i, "user", f"word {i}") for i in range(150)] + [(2, i, "user", f"word {i}") for i in range(90)]
    turns += [(c, i, chance.choice(["user", None]), chance.choice(["a b", "c", None, ""])) for c in range(10, 90) for i in range(chance.randint(1, 6))]
    turns += [(c, i, "user", f"copy {i}") for c in range(100, 160) for i in range(5)]
    turns += [(200, None, "user", "first"), (200, 0, "b", "x"), (200, 0, "a", "y"), (200, 0, "a", "y"), (None, 0, "user", "nobody's"), (-7, 3, "user", "word 0")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    ids = spark.createDataFrame([(500,), (501,), (1,), (None,)], "conv_id long")
    found = conversation_starts(table, ids).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute_force_tree(turns, [500, 501])
    assert conversation_starts(table.filter("false")).count() == 0


def edits(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_match_brute_force(spark, monkeypatch):
    chance = random.Random(4)
    stems = ["".join(chance.choices("abcé", k=chance.randint(5, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa"]
    words = []
    for stem in stems:
        words += [stem] * chance.choice([3, 9, 40])
        for _ in range(8):
            at = chance.randrange(len(stem))
            words += [chance.choice([stem[:at] + stem[at + 1 :], stem[:at] + "b" + stem[at:], stem[:at] + "c" + stem[at + 1 :]])] * chance.randint(1, 8)
    chance.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "12 ?!", "ABCÉA-abcéa_Abcéa1", "É" * 300, "É" * 300, "É" * 301, "É" * 300]
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [o for o in counts if edits(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    expected = {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    assert set(map(tuple, spelling.variants(docs).collect())) == expected
    assert len(form) > 50 and any(root(w) != f for w, f in form.items())
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 7)
    monkeypatch.setattr(spelling, "TILE_WORDS", 5)
    monkeypatch.setattr(spelling, "BIN_ROWS", 100)
    assert set(map(tuple, spelling.variants(docs).collect())) == expected
    assert spelling.variants(docs.filter("false")).count() == 0
