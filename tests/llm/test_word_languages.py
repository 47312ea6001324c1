"""Word languages against enumeration of all labellings, and on made-up languages."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from clickcredit.llm import word_languages
from clickcredit.llm.word_languages import expected_moves, label_words, probabilities, train

DOCS = "doc_id long, text string, lang string"
#: Two invented languages that share their letters, but not how these follow each other.
SYLLABLES = {"aa": ["bon", "tari", "lune", "sol"], "bb": ["nob", "riat", "enul", "los"]}


def _words(lang: str, size: int, draw: random.Random) -> list[str]:
    return ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(size)]


@pytest.mark.parametrize("size", [1, 2, 7])
def test_probabilities_equal_enumeration(size):
    draw = np.random.default_rng(size)
    scores, transitions, first = draw.normal(size=(size, 3)), draw.normal(size=(3, 3)), np.arange(size) % 4 == 0
    each, moves, total = np.zeros((size, 3)), np.zeros((3, 3)), 0.0
    for labels in itertools.product(range(3), repeat=size):
        steps = [(labels[t - 1], labels[t]) for t in range(size) if not first[t]]
        weight = np.exp(scores[np.arange(size), labels].sum() + sum(transitions[x] for x in steps))
        total += weight
        each[np.arange(size), labels] += weight
        for x in steps:
            moves[x] += weight
    found, came, comes = probabilities(scores, transitions, first)
    assert np.allclose(found, each / total)
    if size <= 4:  # expected moves are for one text
        assert np.allclose(expected_moves(came, comes, transitions), moves / total)


def test_languages_of_whole_and_mixed_texts(spark, monkeypatch):
    monkeypatch.setattr(word_languages, "SLICE", 2_000)  # several slices a text
    draw = random.Random(4)
    rows = [(k, " ".join(_words(lang, 40, draw)), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    model = train(spark.createDataFrame([*rows, (900, None, "aa"), (901, "bon", None)], DOCS))
    assert model[0] == ["aa", "bb"]
    mixed = [" ".join(_words(lang, 30, draw)) for lang in ("aa", "bb", "aa")]
    texts = [" ".join(_words(lang, 60, draw)) for lang in ("aa", "bb") * 10]
    odd = ["", None, " 12, !\n", "İ 日本 x", " ".join(_words("bb", 20_000, draw)), ", ".join(mixed)]
    docs = spark.createDataFrame([(k, x, "wrong") for k, x in enumerate(texts + odd)] + [(None, texts[1], None), (1, texts[1], "again")], DOCS)
    got = label_words(docs, model).collect()
    assert len(got) == len(texts) + len(odd) + 2 and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[k].lang for k in range(20)] == ["aa", "bb"] * 10 and by_id[None].lang == "bb"
    assert [(by_id[k].lang, by_id[k].score, by_id[k].runs) for k in (20, 21, 22)] == [("und", 0.0, [])] * 3
    assert by_id[23].lang in ("aa", "bb") and by_id[24].lang == "bb" and by_id[25].lang == "aa"
    runs = [(r.lang, r.end - r.start) for r in by_id[25].runs]
    assert [x for x, _ in runs] == ["aa", "bb", "aa"]
    assert all(abs(size - len(part)) < 25 for (_, size), part in zip(runs, mixed))


def test_no_labels_and_no_texts(spark):
    empty = spark.createDataFrame([], DOCS)
    model = train(empty)
    docs = spark.createDataFrame([(1, "some text", "aa")], DOCS)
    assert [(r.lang, r.score) for r in label_words(docs, model).collect()] == [("und", 0.0)]
    assert label_words(empty, model).count() == 0
