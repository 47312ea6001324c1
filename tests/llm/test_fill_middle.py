"""Fill-in-the-middle texts: exact round trips and a plain version with regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from clickcredit.llm.fill_middle import WideCharacters, fill_in_middle, restored, unit_starts

DOCS = "doc_id long, text string, output string"
TEXTS = ["", None, "é", "Hello, world", "a<P>b", "日本語 and ABC\n\n", "😀" * 40, "x" * 5000, "<<S", "Straße über Ñandú 12,5 % <b>", "\t\n ", "word " * 30_000]


def _plainly(doc_id, text):
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return n, form, len(prefix), len(middle), output


def test_cuts_convert_between_bytes_and_characters():
    for text in filter(None, TEXTS):
        wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
        cuts = np.array(sorted({0, len(text), *random.Random(1).choices(range(len(text)), k=50)}))
        taken = np.array([len(text[:k].encode()) for k in cuts])
        assert (wide.to_bytes(cuts) == taken).all() and (wide.to_characters(taken) == cuts).all()


def test_units_are_words_and_single_characters():
    for text in filter(None, TEXTS):
        data = text.encode()
        starts = unit_starts(np.frombuffer(data, np.uint8))
        assert [data[a:b].decode() for a, b in zip(starts, starts[1:])] == re.findall(r"[A-Za-z]+|[^A-Za-z]", text)


def test_outputs_equal_the_plain_version_and_restore_the_text(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "clash") for k in range(400)] + [(None, "no id", "x"), (3, TEXTS[3], "again")]
    made = fill_in_middle(spark.createDataFrame(rows, DOCS))
    got = made.select("*", restored(made["output"], made["form"]).alias("text")).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    texts = {doc_id: text for doc_id, text, _ in rows}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plainly(r.doc_id, texts[r.doc_id])
        assert r.text == (texts[r.doc_id] or "")
    assert fill_in_middle(spark.createDataFrame([], DOCS)).count() == 0
