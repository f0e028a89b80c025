"""Window operators: ranks within groups, shares, running totals and row ids.

Windows over raw rows partition by a key, so each key's rows meet in one
task.  Where a key could be hot, callers aggregate first and rank the
aggregates.  Orders over a whole table (running totals, consecutive ids)
never use an unpartitioned window: rows are bucketed by value ranges, each
bucket is ordered on its own and bucket offsets are added afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys):
    return [keys] if isinstance(keys, (str, Column)) else list(keys)


def top_n_per_group(
    df: DataFrame,
    group,
    order,
    n: int,
    rank_col: str = "rank",
    method: str = "dense_rank",
) -> DataFrame:
    """Rows whose rank within ``group`` by ``order`` is at most ``n``.

    ``method`` is ``dense_rank`` (ties share a rank, so more than n rows can
    come back), ``rank`` or ``row_number``.  Spark pushes the rank limit
    below the shuffle (a partial window group limit), so each task sends
    at most about n rows per group.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*_cols(order))
    fn = {"dense_rank": F.dense_rank, "rank": F.rank, "row_number": F.row_number}[method]
    return df.withColumn(rank_col, fn().over(w).cast("int")).where(F.col(rank_col) <= n)


def share_of_total(df: DataFrame, n_col: str = "n", share_col: str = "share", total_col: str | None = None) -> DataFrame:
    """Add each row's share of the column total.  Use on aggregated (small) frames."""
    total = F.sum(F.col(n_col)).over(Window.partitionBy())
    out = df.withColumn(share_col, F.col(n_col) / total)
    if total_col:
        out = out.withColumn(total_col, total)
    return out


def share_within_group(df: DataFrame, group, n_col: str = "n", pct_col: str = "pct", scale: float = 100.0) -> DataFrame:
    """Percentage (or fraction with ``scale=1``) of each row's count within its group."""
    total = F.sum(F.col(n_col)).over(Window.partitionBy(*_cols(group)))
    return df.withColumn(pct_col, F.col(n_col) * F.lit(scale) / total)


def group_transform(df: DataFrame, keys, aggs: dict) -> DataFrame:
    """Attach group aggregates (name -> aggregate Column) to every row of the group."""
    w = Window.partitionBy(*_cols(keys))
    return df.withColumns({name: expr.over(w) for name, expr in aggs.items()})


#: Rows that one task orders at a time.
ROWS_PER_RANGE = 1_000_000


def _range_buckets(df: DataFrame, order_col: str, rows_per_range: int) -> DataFrame:
    """Number rows by value ranges of about ``rows_per_range`` rows each; equal values share a range."""
    ranges = math.ceil(df.count() / rows_per_range)
    if ranges <= 1:
        return df.withColumn("_bucket", F.lit(0))
    probs = [i / ranges for i in range(1, ranges)]
    found = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, max(10_000, 10 * ranges))).first()[0]
    bounds = sorted(set(found or []))
    step = math.isqrt(len(bounds)) + 1

    def array(values: list[float]) -> Column:
        return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda bound: bound < F.col(order_col).cast("double")))

    # Every step-th bound tells which stretch of bounds to look through.
    before = (F.greatest(below(array(bounds[::step])), F.lit(1)) - 1) * step
    numbered = df.withColumn("_before", before)
    return numbered.withColumn("_bucket", F.col("_before") + below(F.slice(array(bounds), F.col("_before") + 1, F.lit(step)))).drop("_before")


def running_total(
    df: DataFrame,
    order_col: str,
    value_cols,
    ascending: bool = True,
    rows_per_range: int = ROWS_PER_RANGE,
    suffix: str = "_cum",
) -> DataFrame:
    """Cumulative sums of ``value_cols`` in ``order_col`` order, ties included.

    Rows with equal ``order_col`` get the same running value (a range frame).
    The table is split into value-range buckets, each bucket runs its own
    window, and the totals of earlier buckets are added as offsets, so no
    step puts the whole table in one task.
    """
    value_cols = _cols(value_cols)
    keyed = _range_buckets(df.where(F.col(order_col).isNotNull()), order_col, rows_per_range)
    if not ascending:
        keyed = keyed.withColumn("_bucket", -F.col("_bucket"))
    order = F.col(order_col).asc() if ascending else F.col(order_col).desc()
    w = Window.partitionBy("_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    local = keyed.withColumns({f"{v}{suffix}": F.sum(F.col(v)).over(w) for v in value_cols})
    bucket_totals = keyed.groupBy("_bucket").agg(*[F.sum(F.col(v)).alias(f"_tot_{v}") for v in value_cols])
    wb = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_tot_{v}").over(wb), F.lit(0)).alias(f"_off_{v}") for v in value_cols]
    )
    joined = local.join(F.broadcast(offsets), "_bucket")
    return joined.withColumns(
        {f"{v}{suffix}": F.col(f"{v}{suffix}") + F.col(f"_off_{v}") for v in value_cols}
    ).drop("_bucket", *[f"_off_{v}" for v in value_cols])


def add_row_id(df: DataFrame, order_col: str, id_col: str = "row_id", start: int = 1, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Consecutive identifiers ``start, start+1, ...`` in ``order_col`` order.

    ``order_col`` should be unique; ties are broken arbitrarily.  Buckets of
    value ranges are numbered on their own and shifted by the row counts of
    earlier buckets (a small table of one row per bucket).
    """
    keyed = _range_buckets(df, order_col, rows_per_range)
    w = Window.partitionBy("_bucket").orderBy(F.col(order_col).asc())
    local = keyed.withColumn(id_col, F.row_number().over(w))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    wb = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(wb), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, F.col(id_col) + F.col("_offset") + F.lit(start - 1))
        .drop("_bucket", "_offset")
    )
