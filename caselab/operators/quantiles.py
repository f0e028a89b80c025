"""Exact quantiles by rank selection.

A quantile is the value at a known rank.  Each pass counts how many values fall
into equal parts of the range that still holds the rank, and goes on with the
one part that it lies in.  Tasks send these counts only, never values, so
neither a column's size nor its number of distinct values is held anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Parts that each pass divides a range into.
PARTS = 200


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: str | None = None) -> list[tuple]:
    """``(group, column, values)`` for each value of ``by`` and each column, with linear interpolation between ranks.

    NULL and NaN are left out; ``values`` are None where nothing is left.  All
    columns, groups and ranks share their passes.  ``by`` must have few
    values, as the result has a row for each; without it the group is None.
    """
    group = F.col(f"`{by}`") if by else F.lit(None).cast("string")
    numbers = [F.col(f"`{c}`").cast("double") for c in cols]
    rows = df.select(group.alias("g"), *[F.nanvl(x, F.lit(None)).alias(f"v{i}") for i, x in enumerate(numbers)])
    stats = [f(f"v{i}") for i in range(len(cols)) for f in (F.count, F.min, F.max)]
    found: dict[tuple, float] = {}
    sizes, open_ = {}, {}
    for row in rows.groupBy("g").agg(*stats).collect() if by else rows.agg(F.lit(None), *stats).collect():
        for i in range(len(cols)):
            n, low, high = row[1 + 3 * i : 4 + 3 * i]
            sizes[row[0], i] = n
            for p in probs if n else ():
                for rank in (math.floor((n - 1) * p), math.ceil((n - 1) * p)):
                    open_[row[0], i, rank] = (low, high, 0)

    long = rows.select("g", F.inline(F.array(*[F.struct(F.lit(i).alias("c"), F.col(f"v{i}").alias("v")) for i in range(len(cols))])))
    while True:
        found |= {key: low for key, (low, high, _) in open_.items() if low == high}
        open_ = {key: held for key, held in open_.items() if key not in found}
        if not open_:
            break
        ranges = {held: k for k, held in enumerate(sorted({(key[:2], held) for key, held in open_.items()}, key=repr))}
        counted = _count_parts(long, ranges)
        for key, held in open_.items():
            before = held[2]
            for n, low, high in counted[ranges[key[:2], held]]:
                if key[2] < before + n:
                    open_[key] = (low, high, before)
                    break
                before += n
    return [(g, cols[i], [_between(found, g, i, (n - 1) * p) if n else None for p in probs]) for (g, i), n in sizes.items()]


def _count_parts(long: DataFrame, ranges: dict) -> dict[int, list[tuple]]:
    """Per range its parts in ascending order: how many values each holds, the least and the largest."""
    kind = T.StructType([T.StructField("in_g", long.schema["g"].dataType), *T.StructType.fromDDL("in_c int, low double, high double, range int")])
    wanted = [(g, i, low, high, k) for ((g, i), (low, high, _)), k in ranges.items()]
    wanted = F.broadcast(long.sparkSession.createDataFrame(wanted, kind))  # two ranks at most for each value of the result
    inside = F.col("g").eqNullSafe(F.col("in_g")) & (F.col("c") == F.col("in_c")) & F.col("v").between(F.col("low"), F.col("high"))
    share = (F.col("v") - F.col("low")) / (F.col("high") - F.col("low"))
    part = F.least(F.floor(share * PARTS), F.lit(PARTS - 1)).alias("part")
    counted = long.join(wanted, inside).groupBy("range", part).agg(F.count("*"), F.min("v"), F.max("v"))
    parts: dict[int, list[tuple]] = {}
    for k, _, n, low, high in sorted(counted.collect()):  # PARTS rows for each range at most
        parts.setdefault(k, []).append((n, low, high))
    return parts


def _between(found: dict[tuple, float], group, column: int, position: float) -> float:
    low, high = math.floor(position), math.ceil(position)
    if low == high or found[group, column, low] == found[group, column, high]:
        return found[group, column, low]
    return (high - position) * found[group, column, low] + (position - low) * found[group, column, high]
