"""Shards along a Hilbert curve through several metadata dimensions.

Each dimension is cut into bins of about equal row counts, a curve visits all cells of the
grid of bins, and runs along it become shards. Rows that are close in every dimension end
up close on the curve, so a shard, and each row group in it, spans a small range of each
dimension, and readers skip most files for a filter on any of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of each dimension on the grid: 32 bins.
BITS = 5


def curve_steps(dims: int) -> list[int]:
    """What one level of the curve does, as a table over (state, corner).

    A state is an entry corner e and a direction d of a cube, numbered e * dims + d. Each
    entry holds the place of the corner on the curve, in the low bits, and the next state.
    """
    full = (1 << dims) - 1
    left = lambda x, k: ((x << k % dims) | (x >> (dims - k % dims))) & full
    gray = lambda x: x ^ (x >> 1)
    place = {gray(w): w for w in range(full + 1)}
    ones = lambda x: (~x & (x + 1)).bit_length() - 1  # trailing ones
    steps = []
    for entry in range(full + 1):
        for direction in range(dims):
            for corner in range(full + 1):
                w = place[left(corner ^ entry, dims - (direction + 1) % dims)]
                begin = 0 if w == 0 else gray(2 * ((w - 1) // 2))
                turn = 0 if w == 0 else ones(w - 1 if w % 2 == 0 else w)
                e, d = entry ^ left(begin, direction + 1), (direction + turn + 1) % dims
                steps.append((e * dims + d) << dims | w)
    return steps


def curve_index(bins: list[Column], bits: int = BITS) -> Column:
    """The place on the curve of the cell with these bins, each below 2 ** bits."""
    dims = len(bins)
    table = F.array(*map(F.lit, curve_steps(dims)))
    state, index = F.lit(0), F.lit(0).cast("long")
    for level in reversed(range(bits)):
        corner = F.lit(0)
        for k, bin_ in enumerate(bins):
            corner = corner + F.shiftleft(F.shiftright(bin_, level).bitwiseAND(F.lit(1)), k)
        step = F.get(table, F.shiftleft(state, dims) + corner)
        index = F.shiftleft(index, dims) + step.bitwiseAND(F.lit((1 << dims) - 1))
        state = F.shiftright(step, dims)
    return index


def _numbers(rows: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension as a number in the same order; of texts, the six bytes after what all share."""
    kinds = dict(rows.dtypes)
    texts = [x for x in dimensions if kinds[x] == "string"]
    ends = rows.agg(F.lit(0), *(f(x).alias(f"{f.__name__}_{x}") for x in texts for f in (F.min, F.max))).first()
    numbers = []
    for x in dimensions:
        if x not in texts:
            numbers.append(F.col(x).cast("double"))
            continue
        low, high = (ends[f"{f}_{x}"] or "" for f in ("min", "max"))
        same = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        tail = F.rpad(F.hex(F.encode(F.substring(x, same + 1, 6), "UTF-8")), 12, "0")
        numbers.append(F.conv(tail, 16, 10).cast("double"))
    return numbers


def _bin(number: Column, bounds: list[float]) -> Column:
    """How many bounds lie below the number; none below a null."""
    if not bounds:
        return F.lit(0)
    return F.when(number.isNull(), 0).otherwise(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < number)))


def hilbert_shards(rows: DataFrame, dimensions: list[str], order: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """The rows with `curve` (their cell's place), `shard` and `slot` (their place in the shard).

    Shards are runs along the curve whose row counts differ by one at most. Rows of one cell
    follow a hash of `order`, and then `order` itself; rows equal in it are interchangeable.
    Nulls fall into the first bin. With fewer rows than shards, some shards are empty; an
    empty table gives an empty result.

    A crowded cell is split by the hash into parts. A part has about as many rows as there
    are parts, near the square root of all rows, so neither ranking the rows of a part nor
    adding up the parts outgrows a task.
    """
    numbers = _numbers(rows, dimensions)
    cuts = [k / (1 << bits) for k in range(1, 1 << bits)]
    stats = rows.agg(F.count("*").alias("n"), *(F.percentile_approx(x, cuts, 1000).alias(f"d{k}") for k, x in enumerate(numbers))).first()
    total = stats["n"]
    bins = []
    for k, number in enumerate(numbers):
        bins.append(_bin(number, sorted(set(stats[f"d{k}"] or []))))
    placed = rows.withColumn("curve", curve_index(bins, bits))

    part_rows = max(1, math.isqrt(total))
    cells = placed.groupBy("curve").agg(F.ceil(F.count("*") / part_rows).alias("parts"))  # 2 ** (bits * dims) rows at most
    mixed = F.pmod(F.xxhash64(*order), F.lit(1 << 40))
    parted = placed.join(F.broadcast(cells), "curve").withColumn("part", F.shiftright(mixed * F.col("parts"), 40)).drop("parts")
    along = Window.orderBy("curve", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parted.groupBy("curve", "part").agg(F.count("*").alias("size"))
    parts = parts.select("curve", "part", F.coalesce(F.sum("size").over(along), F.lit(0)).alias("before"))
    inside = Window.partitionBy("curve", "part").orderBy(mixed, *order)
    place = F.col("before") + F.row_number().over(inside) - 1
    ranked = parted.join(parts, ["curve", "part"]).withColumn("place", place).drop("before", "part")
    exact = F.expr(f"(place * {shards}) div {max(1, total)}")
    return (
        ranked.withColumn("shard", exact.cast("int"))
        .withColumn("slot", F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}"))
        .drop("place")
    )
