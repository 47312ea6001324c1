"""Near-duplicate joins and sharding against brute force, on small rows made up here."""

from __future__ import annotations

import math
import random

import pytest

from clickcredit.llm.components import components
from clickcredit.llm.embedding_links import embedding_links, encode, estimates
from clickcredit.llm.hilbert_shards import curve_index, hilbert_shards
from clickcredit.llm.jaccard_join import choose_bands, drop_near_duplicates, near_duplicates

WORDS = [a + b for a in "bdfgklmnprst" for b in ("ara", "elo", "ino", "usk", "eth")]


def _prose(seed: int, size: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=size)


def _classes(links: dict) -> dict:
    """The smallest id reachable from each."""
    found = {}
    for start in sorted(links):
        stack = [start]
        while stack:
            if (x := stack.pop()) not in found:
                found[x] = start
                stack += links[x]
    return found


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("clickcredit.llm.blocks.block_members.__defaults__", (4,))  # several blocks a key
    base, texts = _prose(1, 120), {}
    for k in range(12):  # near copies, each with some words changed
        words = list(base)
        for at in random.Random(k).sample(range(120), k % 4):
            words[at] = "changed"
        texts[k] = " ".join(words)
    texts |= {20: texts[3], 21: texts[3].upper() + "!", 30: " ".join(_prose(2, 50)), 31: "two words", 32: "Two, words", 33: "", 34: None, 35: " . "}
    texts[36] = " ".join(_prose(3, 30_000))
    rows = [(k, v, "x") for k, v in texts.items()] + [(30, texts[30], "again")]

    def grams(text):
        words = [w for x in (text or "").split() if (w := "".join(filter(str.isalnum, x)).lower())]
        return {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()

    sets = [(k, grams(v)) for k, v, _ in rows]
    near = lambda a, b: a and b and len(a & b) / len(a | b) >= 0.8
    links, counts = {k: set() for k in texts}, []
    for x, (k, a) in enumerate(sets):
        others = [m for y, (m, b) in enumerate(sets) if y != x and near(a, b)]
        links[k] |= set(others)
        counts.append((k, len(others)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    got = near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_links) for r in got) == sorted(counts)
    assert {r.doc_id: r.class_id for r in got} == _classes(links)
    stay = drop_near_duplicates(docs)
    assert stay.columns == docs.columns and sorted(r.doc_id for r in stay.collect()) == sorted(set(_classes(links).values()))


def test_near_duplicates_of_nothing_and_without_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    text = " ".join(_prose(5, 40))
    got = near_duplicates(spark.createDataFrame([(None, text), (7, text), (None, "alone here")], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links, r.kept) for r in got.collect()) == [(0, 0, 0, True), (0, 7, 1, False), (7, 7, 1, True)]


def test_bands_reach_the_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = choose_bands(similarity, 0.99)
        assert 1 - (1 - similarity**rows) ** bands >= 0.99 and bands * rows <= 160


def test_components_of_a_long_chain(spark):
    edges = [(str(k).zfill(3).encode(), str(k + 1).zfill(3).encode()) for k in range(60) if k != 30]
    got = components(spark.createDataFrame(edges, "node binary, other binary")).collect()
    assert {int(r.node): int(r.component) for r in got} == {k: 0 if k <= 30 else 31 for k in range(1, 61) if k != 31}


def test_embedding_links_equal_brute_force(spark):
    draw = random.Random(3)
    point = lambda: [draw.gauss(0, 1) for _ in range(32)]
    rows = [(k, point()) for k in range(200)]
    for k in range(200, 260):
        rows.append((k, [x + draw.gauss(0, 0.2) for x in rows[k % 5][1]]))
    rows += [(300, rows[7][1]), (301, [3 * x for x in rows[7][1]]), (302, [0.0] * 32), (303, None), (304, []), (305, [float("nan")] * 32), (306, [1.0, None]), (307, [1e300] * 32)]
    usable = {k: v for k, v in rows if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    unit = lambda v: [x / max(map(abs, v)) for x in v]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    links = {k: {m for m in usable if m != k and k in usable and cosine(unit(usable[k]), unit(usable[m])) >= 0.9} for k, _ in rows}
    got = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.99999).collect()
    assert {r.vec_id: r.n_links for r in got} == {k: len(v) for k, v in links.items()}
    assert {r.vec_id: r.component_id for r in got} == _classes(links)
    assert embedding_links(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_code_estimates_are_unbiased():
    import numpy as np

    draw = np.random.default_rng(1)
    x = draw.standard_normal((400, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    guess, spread = estimates(*encode(x, 256), x)
    off = (guess - x @ x.T)[~np.eye(400, dtype=bool)]
    assert abs(off.mean()) < 0.002 and off.std() < spread.mean()


@pytest.mark.parametrize("dims", [2, 3])
def test_curve_visits_neighbouring_cells(spark, dims):
    from pyspark.sql import functions as F

    size = 8
    cells = spark.range(size**dims).select(*(F.expr(f"cast((id div {size**k}) % {size} as int)").alias(f"x{k}") for k in range(dims)))
    got = cells.withColumn("at", curve_index([F.col(f"x{k}") for k in range(dims)], 3)).orderBy("at").collect()
    assert [r["at"] for r in got] == list(range(size**dims))
    assert all(sum(abs(a[k] - b[k]) for k in range(dims)) == 1 for a, b in zip(got, got[1:]))


def test_shards_are_even_gapless_and_narrow(spark):
    rows = [(k, "hot" if k % 3 else f"s{k % 7}", k % 50 if k % 11 else None) for k in range(1000)] + [(5, "hot", 5), (None, None, None)]
    got = hilbert_shards(spark.createDataFrame(rows, "doc_id long, source string, size int"), ["source", "size"], ["doc_id"], 8).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == 1002 and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(len({r["size"] for r in got if r.shard == s}) for s in range(8)) < 8 * 40
    few = hilbert_shards(spark.createDataFrame(rows[:3], "doc_id long, source string, size int"), ["source", "size"], ["doc_id"], 8)
    assert [r.slot for r in few.collect()] == [0, 0, 0]
    assert hilbert_shards(spark.createDataFrame([], "doc_id long, source string"), ["source"], ["doc_id"], 8).count() == 0
