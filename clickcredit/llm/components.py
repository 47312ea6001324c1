"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """(node, other) links -> (node, component): the smallest node that it hangs together with.

    Nodes that are the smallest of their component, or have no link, get no row. Each round
    links every node to the smallest of its neighbours, first from the side of the larger
    ends and then of the smaller ones, which ends in one star for each component after a
    few rounds. Each round's edges are checkpointed, and never outnumber the first ones by
    more than the nodes.
    """
    checkpoint_root(edges.sparkSession)
    links = _downward(edges.select(F.col("node").alias("a"), F.col("other").alias("b"))).checkpoint()
    mark = _mark(links)
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _downward(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        links = _downward(small.select("x.*")).checkpoint()
        before, mark = mark, _mark(links)
        if mark == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node a to the smaller node b, without loops."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
