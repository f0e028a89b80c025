"""Sorts, limits, top-k and row-set operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys):
    return [keys] if isinstance(keys, (str, Column)) else list(keys)


def sort_rows(df: DataFrame, keys, ascending=True) -> DataFrame:
    """Multi-key sort with per-key direction; NULLs sort last either way."""
    keys = _cols(keys)
    asc = ascending if isinstance(ascending, (list, tuple)) else [ascending] * len(keys)
    order = [
        (F.col(k) if isinstance(k, str) else k).asc_nulls_last()
        if a
        else (F.col(k) if isinstance(k, str) else k).desc_nulls_last()
        for k, a in zip(keys, asc)
    ]
    return df.orderBy(*order)


def head(df: DataFrame, n: int, order=None) -> DataFrame:
    """First ``n`` rows in ``order`` (a top-k sort, not a full one)."""
    return (df.orderBy(*_cols(order)) if order is not None else df).limit(n)


def top_k(
    df: DataFrame,
    keys,
    k: int,
    agg: Column | None = None,
    name: str = "n",
    exclude: dict | None = None,
    rank_col: str = "rank",
    extra_aggs: dict | None = None,
) -> DataFrame:
    """The ``k`` largest groups by ``agg`` (default: row count), ranked 1..k.

    Ties are broken by the key columns ascending.  ``exclude`` maps key
    columns to values that are skipped (for example an unknown precinct 0).
    Spark runs this as partial aggregation plus a top-k (no full sort).
    """
    keys = _cols(keys)
    if exclude:
        for c, vals in exclude.items():
            vals = vals if isinstance(vals, (list, tuple, set)) else [vals]
            df = df.where(~F.col(c).isin(*vals))
    aggs = [(agg if agg is not None else F.count(F.lit(1))).alias(name)]
    if extra_aggs:
        aggs += [e.alias(n) for n, e in extra_aggs.items()]
    grouped = df.groupBy(*keys).agg(*aggs)
    order = [F.col(name).desc()] + [F.col(c).asc() for c in keys]
    top = grouped.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_drilldown(df: DataFrame, outer, group, item, value: str, n: int = 2) -> DataFrame:
    """Per outer key: rank groups by count then sum of ``value``; in each of the
    top ``n`` groups, return the item with the largest sum (ties by smaller item)."""
    outer, group, item = _cols(outer), _cols(group), _cols(item)
    g = df.groupBy(*outer, *group).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    w = Window.partitionBy(*outer).orderBy(F.col("n").desc(), F.col("total").desc(), *[F.col(c) for c in group])
    top_groups = g.withColumn("group_rank", F.row_number().over(w)).where(F.col("group_rank") <= n)
    per_item = df.join(top_groups.select(*outer, *group, "group_rank"), [*outer, *group]).groupBy(
        *outer, *group, "group_rank", *item
    ).agg(F.sum(value).alias("item_total"))
    wi = Window.partitionBy(*outer, *group).orderBy(F.col("item_total").desc(), *[F.col(c) for c in item])
    return per_item.withColumn("_r", F.row_number().over(wi)).where(F.col("_r") == 1).drop("_r")


def examples_per_class(df: DataFrame, label: str, n: int, order, rank_col: str = "rank") -> DataFrame:
    """``n`` example rows per class, first in ``order``."""
    w = Window.partitionBy(label).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Append rows, aligning columns by name; missing columns become NULL; duplicates stay."""
    out = df
    for o in others:
        out = out.unionByName(o, allowMissingColumns=True)
    return out
