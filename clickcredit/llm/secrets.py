"""Secrets in texts, and credentials that only show by their company.

Assignments of passwords and tokens, access-key identifiers and long hexadecimal runs are
reported wherever they stand. Weak candidates look like parts of a credential but often are
harmless: a bare account identifier, an unnamed random string, an endpoint. They are
reported only where an identifier, a secret and an endpoint, or two of these with the
secret among them, stand within REACH characters of each other. Parts that overlap, such as a
link and a random string in it, are no company for each other.

Everything runs as column expressions. The texts are never shuffled, only the places found.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REACH = 300
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
#: kind, pattern, group that is measured, its least length, role in a credential, weak.
KINDS = [
    ("assign", ASSIGN, 2, 12, "secret", False),
    ("access", r"AKIA[A-Z0-9]{14,}+", 0, 18, "identifier", False),
    ("hex", r"[0-9a-f]{16,}+", 0, 16, "secret", False),
    ("account", r"""(?i:\b(?:user(?:name)?|login|client_?id|account)["']?\x20?[:=]\x20?["']?)([A-Za-z0-9_.@-]+)""", 1, 3, "identifier", True),
    ("random", r"[A-Za-z0-9+/_-]{24,}+", 0, 24, "secret", True),
    ("endpoint", r"(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s\"'<>]++", 0, 10, "endpoint", True),
]
#: What a match of a kind must also hold, in any order.
HOLDS = {"random": ["[0-9]", "[A-Z]", "[a-z]"]}
BASE = [kind for kind, *_, weak in KINDS if not weak]
ROLES = ("identifier", "secret", "endpoint")


def _found(text: Column, number: int, pattern: str, group: int, least: int, holds: list[str]) -> Column:
    """(number, match, gap, size, long enough) of each match; the gap is the text since the last one."""
    regex = F.lit(pattern)
    matches, gaps = F.regexp_extract_all(text, regex, F.lit(0)), F.split(text, pattern, -1)
    measured = F.regexp_extract_all(text, regex, F.lit(group))
    each = F.transform(
        F.arrays_zip(matches.alias("m"), measured.alias("v"), F.slice(gaps, 1, F.size(matches)).alias("g")),
        lambda x, k: F.struct(
            F.lit(number).alias("kind"),
            k.alias("match"),
            F.char_length(x["g"]).alias("gap"),
            F.char_length(x["m"]).alias("size"),
            reduce(and_, (x["m"].rlike(part) for part in holds), F.char_length(x["v"]) >= least).alias("fits"),
        ),
    )
    return F.when(text.rlike(pattern), each).otherwise(F.array().cast("array<struct<kind:int,match:int,gap:int,size:int,fits:boolean>>"))


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """One row per document: doc_id and `spans`, an array of (start, kind, end, weak) in order.

    Positions count characters, and the end is exclusive. Kinds are numbered as in KINDS.
    Null, empty and harmless texts have an empty array. Each row of the table is searched by
    itself, whether or not it shares its doc_id or text with another. An empty table gives an
    empty result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*(_found(text, k, pattern, group, least, HOLDS.get(kind, [])) for k, (kind, pattern, group, least, _, _) in enumerate(KINDS)))
    places = (
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), found.alias("found"))
        .select("doc_id", "row", F.explode_outer("found").alias("f"))
        .select("doc_id", "row", "f.*")
        .repartition("row")
    )
    so_far = Window.partitionBy("row", "kind").orderBy("match")
    role = F.get(F.array(*(F.lit(ROLES.index(role)) for *_, role, _ in KINDS)), "kind")
    parts = (
        places.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn("role", F.when(F.col("fits"), role))
        .withColumn("weak", F.get(F.array(*(F.lit(weak) for *_, weak in KINDS)), "kind"))
    )
    # Every part twice, at its start and at its end: going forwards, the ends passed so far are
    # those of parts that don't overlap this one, and going backwards the starts are.
    mark = lambda place, starts: F.struct(F.col(place).alias("place"), F.lit(starts).alias("starts"))
    ends = F.explode(F.array(mark("end", False), mark("start", True)))
    marks = parts.withColumn("mark", ends).select("*", "mark.*").drop("mark")
    before = Window.partitionBy("row").orderBy("place", "starts").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row").orderBy(F.desc("place"), F.desc("starts")).rowsBetween(Window.unboundedPreceding, 0)
    near = {}
    for k, name in enumerate(ROLES):
        last_end = F.max(F.when((F.col("role") == k) & ~F.col("starts"), F.col("place"))).over(before)
        next_start = F.min(F.when((F.col("role") == k) & F.col("starts"), F.col("place"))).over(after)
        gap = F.when(F.col("starts"), F.col("place") - last_end).otherwise(next_start - F.col("place"))
        near[name] = F.coalesce(gap <= reach, F.lit(False))
    linked = F.when(F.col("role") == ROLES.index("secret"), near["identifier"] | near["endpoint"]).otherwise(near["secret"])
    span = F.struct(*(F.col(x).cast("int").alias(x) for x in ("start", "kind", "end")), "weak")
    return (
        marks.withColumn("linked", linked)
        .groupBy("row", "doc_id", "start", "kind", "end", "weak", "fits")
        .agg(F.max("linked").alias("linked"))
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list(F.when(F.col("fits") & (~F.col("weak") | F.col("linked")), span))).alias("spans"))
        .drop("row")
    )


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, with commas between."""
    kinds = F.array(*(F.lit(kind) for kind, *_ in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
