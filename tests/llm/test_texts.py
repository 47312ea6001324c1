"""Text operators against plain Python, on small rows made up here. No credential is real."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

from clickcredit.llm import text_classifier, words
from clickcredit.llm.decontaminate import benchmark_matches, drop_contaminated
from clickcredit.llm.line_dedup import drop_shared_lines
from clickcredit.llm.mixing import fit_steps, mix, mixing_rates, rate_after
from clickcredit.llm.quality import keep_good, score_quality
from clickcredit.llm.queries import mix_domains, scan_secrets
from clickcredit.llm.secrets import HOLDS, KINDS, find_secrets, joined_spans
from clickcredit.llm.text_classifier import labelled_texts
from clickcredit.llm.token_files import PieceIds, pack, piece_ids, read_token_files, unpack, write_token_files
from clickcredit.llm.url_lists import judge_captures

DOCS = "doc_id long, text string, source string"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("ara", "elo", "ino", "usk", "eth")]


def _prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def test_packed_ids_round_trip():
    draw = np.random.default_rng(2)
    for size in (1, 7, 5000):
        ids = (draw.integers(0, 2**62, size, np.uint64) >> draw.integers(0, 62, size).astype(np.uint64)).astype(np.uint64)
        ids[::50] = 2**64 - 1
        ends = np.unique([*range(100, size, 100), size])
        words, firsts, escapes = pack(ids, ends)
        assert (unpack(words, escapes) == ids).all()
        assert len(firsts) == len(ends) and (np.diff(firsts) > 0).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["", None, "It's Ünïcode, straße; ΟΔΟΣ\t　İx 12,5% <|endoftext|> é äb", "  \n\n x", "?!", "日本語 text", "A" * 5000, _prose(1, 20_000)]
    rows = [(k, text, "s") for k, text in enumerate([*odd, *(_prose(k, 30) for k in range(50))])] + [(None, "no id", "s"), (3, odd[3], "s")]
    write_token_files(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), DOCS), f"{scratch}/ids", path, 2)
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = sorted(map(tuple, read_token_files(spark, f"{scratch}/ids").collect()), key=lambda r: r[1])
    assert got == want


def test_full_memory_of_pieces_keeps_those_at_hand(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, learnt = PieceIds(path, limit=12), []
    learn = known._learn
    monkeypatch.setattr(known, "_learn", lambda new: (learnt.append(sorted(new)), learn(new)))
    for text in ("one two three*** four", "one Two three*** five, six", "one Two seven'! It's", "one\nseven'!"):
        ids, sizes = known.encode(pa.array([text, None, text], pa.large_string()))
        want = known.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want * 2 and sizes.tolist() == [len(want), 0, len(want)]
    assert learnt == [["", "four", "one", "three***", "two"], ["Two", "five,", "six"], ["It's", "seven'!"]]


def test_a_process_remembers_pieces_for_one_purpose_at_a_time():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = piece_ids(path)
    uses = [
        (words._known, lambda text: words.word_hashes(text).tolist()),
        (text_classifier._known, lambda text: text_classifier.slots(text).tolist()),
        (ids, lambda text: ids.encode(pa.array([text], pa.large_string()))[0].tolist()),
    ]
    found = [[], []]
    for results in found:
        for memory, use in uses:
            results.append(use(_prose(1, 40)))
            assert memory and not any(other for other, _ in uses if other is not memory)
    assert found[0] == found[1] and all(found[0])


def test_shared_lines_go_except_from_the_last_document(spark):
    notice = "All rights reserved by the makers of this page"
    texts = {k: f"{_prose(k, 12)}\n {notice.upper() if k % 2 else notice}\t\nshort" for k in range(6)}
    texts |= {6: notice + "\n" + notice, 7: None, 8: "", 9: "É" + notice[1:], 10: "\n"}
    rows = [(k, v, "s") for k, v in texts.items()] + [(2, texts[2], "s")]
    got = drop_shared_lines(spark.createDataFrame(rows, DOCS)).collect()
    want = {k: (v or "") if k >= 6 else "\n".join([v.split("\n")[0], "short"]) for k, v in texts.items()}
    assert len(got) == len(rows) and all(r.text == want[r.doc_id] for r in got)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert drop_shared_lines(spark.createDataFrame([(1, "alone", "s")], DOCS)).first()["n_dropped"] == 0
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert {r.doc_id: (r.n_lines, r.n_dropped) for r in got} == {k: ((v or "").count("\n") + 1, int(k < 6)) for k, v in texts.items()}


def _base_spans(text: str) -> str:
    found = []
    for order, (kind, pattern, group, least) in enumerate(
        [
            ("assign", r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
            ("access", r"AKIA[A-Z0-9]+", 0, 18),
            ("hex", r"[0-9a-f]+", 0, 16),
        ]
    ):
        for m in re.finditer(pattern, text, re.I | re.A if kind == "assign" else 0):
            if len(m.group(group)) >= least:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_base_secrets_equal_plain_search_and_weak_ones_need_company(spark):
    access, key = "AKIA" + "Q7" * 8, "x9Kd" * 10
    texts = [
        None, "", "harmless words only", f'😀 Password = "{key}" é {access}', "token=secret:abcdefghijklmnop", "api_key: short", "f" * 15 + " " + "0a" * 9,
        f"{access} then {key}", f"only {key} here", f"{access}{' far' * 200} {key}", f"{access} " * 300, "secret" * 3000 + "='0123456789abcdef'",
        f"https://db.example.org/x {key}", "https://db.example.org/x alone",
    ]
    docs = spark.createDataFrame([(k, x, "s") for k, x in enumerate(texts)] + [(3, texts[3], "s")], DOCS)
    got = [(r.doc_id, r.s) for r in find_secrets(docs).select("doc_id", joined_spans(F.col("spans")).alias("s")).collect()]
    assert len(got) == len(texts) + 1
    weak = {kind for kind, *_, w in KINDS if w}
    base = lambda s: ",".join(x for x in s.split(",") if x and x.split(":")[0] not in weak)
    for doc_id, spans in got:
        assert base(spans) == _base_spans(texts[doc_id] or ""), doc_id
    linked = {doc_id for doc_id, spans in got if spans != base(spans)}
    assert linked == {3, 7, 12}


def _linked(text: str, reach: int = 300) -> set[tuple[int, int]]:
    """Weak parts that have company, by comparing all pairs of parts."""
    parts = []
    for kind, pattern, group, least, role, weak in KINDS:
        for m in regex.finditer(pattern, text):
            if len(m.group(group)) >= least and all(re.search(x, m.group()) for x in HOLDS.get(kind, [])):
                parts.append((m.start(), m.end(), role, weak))
    near = lambda a, b: 0 <= b[0] - a[1] <= reach or 0 <= a[0] - b[1] <= reach
    return {a[:2] for a in parts if a[3] and any(near(a, b) and a[2] != b[2] and "secret" in (a[2], b[2]) for b in parts)}


def test_linked_parts_equal_comparing_all_pairs(spark):
    # Made-up links, names and keys.
    key = "x" * 50 + "9K" + "d" * 10
    pieces = ["https://example.org/Blog-Post-About-Cats-2024", f"https://db.example.org/{key}", key, "login: someone", "far " * 70, "and", "AKIA" + "Q7" * 8, "0f" * 9]
    draw = random.Random(5)
    texts = [pieces[0], pieces[1], f"{key} login=abc", *(" ".join(draw.choices(pieces, k=draw.randint(2, 9))) for _ in range(60))]
    got = {r.doc_id: {(s.start, s.end) for s in r.spans if s.weak} for r in find_secrets(spark.createDataFrame([(k, x, "s") for k, x in enumerate(texts)], DOCS)).collect()}
    assert got == {k: _linked(x) for k, x in enumerate(texts)}
    assert not got[0] and not got[1] and len(got[2]) == 2


def test_long_hosts_are_under_all_domains_above_them(spark):
    time = lambda hour: dt.datetime(2025, 1, 5, hour)
    captures = [(k, f"https://{host}/", time(hour)) for k, (host, hour) in enumerate([("x.a.b.c.d.e.f.example.org", 16), ("x.a.b.c.d.e.f.example.org", 14), ("b.c.d.e.f.example.org", 16)])]
    got = judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame([("ads", "a.b.c.d.e.f.example.org", time(15), True)], "list string, domain string, dated timestamp, listed boolean"),
    )
    assert sorted(r.page_id for r in got.collect() if r.blocked) == [0]
    assert judge_captures(spark.createDataFrame([], "page_id long, url string, fetched_at timestamp"), spark.createDataFrame([], "list string, domain string, dated timestamp, listed boolean")).count() == 0


def test_lists_hold_from_the_day_they_name_to_the_day_they_drop(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    entries = [("ads", "Bad.example", day(5), True), ("ads", "bad.example", day(10), False), ("spam", ".sub.bad.example", day(1), True), ("spam", None, day(1), True)]
    urls = [("http://user@sub.BAD.example:80/a", 7), ("https://bad.example", 10), ("https://bad.example./x", 9), ("https://notbad.example/", 7), ("no url", 7), (None, 7)]
    captures = [(k, url, day(d)) for k, (url, d) in enumerate(urls)] + [(1, "https://bad.example", None)] + [(0, urls[0][0], day(7))]
    got = judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, domain string, dated timestamp, listed boolean"),
    ).collect()
    assert len(got) == len(captures)
    assert sorted((r.page_id, *r.lists) for r in got if r.blocked) == [(0, "ads", "spam"), (0, "ads", "spam"), (2, "ads")]


def test_edited_passages_are_found_and_clean_documents_stay(spark):
    item = _prose(7, 40)
    words = item.split()
    edited = [("other" if k % 6 == 5 else x) for k, x in enumerate(words)]
    texts = {1: f"{_prose(8, 3000)} {item.upper()} {_prose(9, 50)}", 2: " ".join(edited), 3: _prose(10, 500), 4: None, 5: "", 6: " ".join(words[:6])}
    docs = spark.createDataFrame([(k, v, "s") for k, v in texts.items()] + [(2, texts[2], "s")], DOCS)
    items = spark.createDataFrame([(70, item), (71, "too short"), (72, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in benchmark_matches(docs, items).collect()}
    assert set(got) == {(1, 70), (2, 70)} and got[1, 70] == 1 and 0.5 < got[2, 70] < 1
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [3, 4, 5, 6]
    assert benchmark_matches(docs, items.limit(0)).count() == 0 and benchmark_matches(docs.limit(0), items).count() == 0


def test_edited_copies_are_found_however_many_documents_share_them(spark):
    item = _prose(7, 40)
    edited = " ".join("other" if k % 5 == 4 else x for k, x in enumerate(item.split()))
    docs = spark.createDataFrame([(0, item, "s")] + [(k, f"{_prose(k, 30)} {edited}", "s") for k in range(1, 11)], DOCS)
    found = benchmark_matches(docs, spark.createDataFrame([(70, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == list(range(11))


def test_long_excerpts_of_longer_items_are_found(spark):
    items = {70: _prose(7, 59), 71: _prose(8, 300)}
    cut = lambda item, first, size: " ".join(items[item].split()[first : first + size])
    texts = {1: cut(70, 10, 29), 2: f"{_prose(9, 50)} {cut(71, 90, 140)} {_prose(10, 50)}", 3: cut(71, 20, 12)}
    found = benchmark_matches(spark.createDataFrame([(k, v, "s") for k, v in texts.items()], DOCS), spark.createDataFrame([*items.items()], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 70), (2, 71)]


def test_copies_with_every_third_word_changed_are_found(spark):
    edited = " ".join("other" if k % 3 == 2 else x for k, x in enumerate(_prose(7, 40).split()))
    stock = " ".join(_prose(11, 4))
    docs = spark.createDataFrame([(k, f"{_prose(k, 30)} {edited if k < 10 else stock}", "s") for k in range(200)], DOCS)
    found = benchmark_matches(docs, spark.createDataFrame([(70, f"{_prose(7, 40)}"), (71, f"{_prose(500, 30)} {stock}")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, 70) for k in range(10)]


def _labelled(spark):
    texts = [_prose(k, 40) if k % 3 else " ".join(x + "***" for x in _prose(k, 40).split()) for k in range(300)]
    docs = spark.createDataFrame([(k, x, "s") for k, x in enumerate(texts)] + [(None, None, "s"), (900, "", "s")], DOCS)
    return docs, spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(300)] + [(None, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int")


def test_quality_is_right_on_held_out_documents(spark):
    docs, labels = _labelled(spark)
    got = score_quality(docs, labels).collect()
    held = [r for r in got if r.held_out]
    assert len(got) == 302 and {r.doc_id for r in held} == {k for k in [*range(300), 900] if zlib.crc32(str(k).encode()) % 5 == 0}
    assert all(r.predicted == (r.doc_id % 3 > 0) for r in held if r.doc_id < 300) and all(0 <= r.score <= 1 for r in got)
    assert keep_good(docs, labels).columns == docs.columns
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_mix_reaches_its_target_shares(spark):
    docs, labels = _labelled(spark)
    labelled = docs.join(labels, "doc_id").selectExpr("text", "if(quality = 1, 'plain', 'noise') as domain")
    rates = mixing_rates(docs, labelled, {"plain": 0.9, "noise": 0.1}).toPandas()
    total = (rates.tokens * rates.rate).groupby(rates.domain).sum()
    assert len(rates) == 302 and abs(total["plain"] / total.sum() - 0.9) < 0.03 and abs(total.sum() / rates.tokens.sum() - 1) < 0.03
    mixed = mix(docs, labelled, {"plain": 0.9, "noise": 0.1})
    assert mixed.columns == docs.columns and abs(mixed.count() - rates.copies.sum()) <= 3  # two fits differ by rounding
    assert mix(docs.limit(0), labelled, {"plain": 1.0}).count() == 0


def test_fit_goes_on_where_the_targets_are_out_of_reach(spark):
    shares = spark.createDataFrame([(100, [0.6, 0.4]), (100, [0.4, 0.6])], "tokens long, shares array<double>")
    steps = fit_steps(shares, np.array([0.9, 0.1]))
    rates = [r[0] for r in shares.select(rate_after(steps, 4.0)).collect()]
    assert abs(rates[0] - 2.23) < 0.05 and rates[1] < 0.05
    assert fit_steps(shares.limit(0), np.array([0.9, 0.1])) == []


def test_toxic_documents_do_not_pass_as_clean(spark, scratch):
    # Made-up documents: one of ten invented words marks each toxic one.
    toxic = lambda k: k % 10 == 0
    texts = [f"{_prose(k, 30)} mark{k // 10 % 10} {_prose(-k - 1, 15)}" if toxic(k) else _prose(k, 45) for k in range(4000)]
    spark.createDataFrame([(k, x, "s") for k, x in enumerate(texts)], DOCS).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(k, 1, int(toxic(k))) for k in range(3000)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    unseen = [r for r in mix_domains(spark, scratch).collect() if r.doc_id >= 3000]
    assert sum(r.domain == "toxic" for r in unseen if toxic(r.doc_id)) >= 95  # of 100
    assert sum(r.domain == "toxic" for r in unseen if not toxic(r.doc_id)) <= 9  # of 900


def test_digest_of_kept_text_is_utf8(spark):
    kept = drop_shared_lines(spark.createDataFrame([(1, "é\nß", "s")], DOCS)).selectExpr("sha2(text, 256) as d").first()["d"]
    assert kept == hashlib.sha256("é\nß".encode()).hexdigest()


def test_secret_counts_by_kind(spark, scratch):
    text = f"password=abcdefghijkl1 {'0f' * 8} {'1e' * 8} AKIA{'Z9' * 8}"
    spark.createDataFrame([(1, text, "s"), (2, None, "s")], DOCS).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in scan_secrets(spark, scratch).collect()}
    assert got[1] == (1, 1, 2, hashlib.sha256(_base_spans(text).encode()).hexdigest())
    assert got[2] == (0, 0, 0, hashlib.sha256(b"").hexdigest())


def test_labels_are_chosen_before_they_meet_the_texts(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(50)] + [(None, "no id"), (3, "text 3")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(None, 1)], "doc_id long, quality int")
    every = labelled_texts(docs, labels)
    assert sorted(map(tuple, every.collect())) == sorted([(f"text {k}", k % 2) for k in range(40)] + [("text 3", 1)])
    few = labelled_texts(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), labels.dropna(), 10)
    assert few.count() == 10 and set(map(tuple, few.collect())) <= set(map(tuple, every.collect()))
