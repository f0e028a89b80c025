"""Aggregations, reshaping and one-pass conditional statistics.

Every operator here is a single ``groupBy().agg()`` (or an ungrouped
``agg``), so Spark plans partial aggregation before the shuffle: a hot key
is combined map-side and only one row per key and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys):
    return [keys] if isinstance(keys, (str, Column)) else list(keys)


def totals(df: DataFrame, aggs: dict) -> DataFrame:
    """Ungrouped aggregates, one output column per entry of ``aggs`` (name -> Column)."""
    return df.agg(*[expr.alias(name) for name, expr in aggs.items()])


def frequency(df: DataFrame, keys, dropna: bool = False, name: str = "n") -> DataFrame:
    """Row counts per key combination; ``dropna`` removes rows with a NULL key first."""
    keys = _cols(keys)
    if dropna:
        df = df.na.drop(subset=[k for k in keys if isinstance(k, str)])
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_aggregate(df: DataFrame, keys, aggs: dict) -> DataFrame:
    """Grouped aggregates: ``aggs`` maps output names to aggregate Columns."""
    return df.groupBy(*_cols(keys)).agg(*[expr.alias(name) for name, expr in aggs.items()])


def distinct_values(df: DataFrame, cols) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*_cols(cols)).distinct()


def count_distinct(df: DataFrame, col: str, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Exact (or HyperLogLog++ approximate) count of distinct non-NULL values."""
    fn = F.approx_count_distinct(col, rsd) if approx else F.count_distinct(col)
    return df.agg(fn.alias("n_distinct"))


def conditional_aggregate(df: DataFrame, conditions: dict, value: str | None = None) -> DataFrame:
    """Count, share and (optionally) mean of ``value`` under each condition, in one scan."""
    out = [F.count(F.lit(1)).alias("n_rows")]
    for name, cond in conditions.items():
        out.append(F.count_if(cond).alias(f"n_{name}"))
        out.append(F.try_divide(F.count_if(cond), F.count(F.lit(1))).alias(f"share_{name}"))
        if value is not None:
            out.append(F.avg(F.when(cond, F.col(value))).alias(f"avg_{name}"))
    return df.agg(*out)


def groups_in_range(df: DataFrame, keys, agg: Column, lo, hi, name: str = "value") -> DataFrame:
    """Groups whose aggregate lies in ``[lo, hi]`` (a HAVING clause)."""
    return df.groupBy(*_cols(keys)).agg(agg.alias(name)).where(F.col(name).between(lo, hi))


def period_counts(df: DataFrame, ts: str, parts=("year", "month")) -> DataFrame:
    """Row counts by calendar fields of ``ts``, to expose stray dates."""
    fns = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour}
    return df.groupBy(*[fns[p](F.col(ts)).alias(p) for p in parts]).agg(F.count(F.lit(1)).alias("n"))


def pivot_counts(df: DataFrame, index, column: Column, levels: dict, other: str) -> DataFrame:
    """Rows per ``index`` and level of ``column``, one output column per level; 0 where a level doesn't occur.

    ``levels`` maps values to the names of their columns, and ``other`` counts
    all further values and NULL.  The levels are given, not learned from the
    rows, so later rows give the same columns.
    """
    names = [*levels.values(), other]
    known = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])
    named = df.withColumn("_level", F.coalesce(F.try_element_at(known, column), F.lit(other)))
    return named.groupBy(*_cols(index)).pivot("_level", names).count().na.fill(0, names)


def melt(df: DataFrame, ids, values, variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long; missing values are kept."""
    return df.unpivot(_cols(ids), list(values), variable, value)


def unpivot_stats(row_df: DataFrame, names, fields, name_col: str = "column_name") -> DataFrame:
    """Reshape a one-row frame of ``<name>__<field>`` columns to one row per name.

    A one-row aggregate that computes several statistics for many columns in
    one scan is turned into a long table with ``fields`` as columns.
    """
    structs = [
        F.struct(F.lit(n).alias(name_col), *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names
    ]
    return row_df.select(F.inline(F.array(*structs)))


def supply_demand_gap(df: DataFrame, keys, status: str = "status", served: str = "Trip Completed") -> DataFrame:
    """Demand (all requests), supply (served ones) and their gap per key."""
    return (
        df.groupBy(*_cols(keys))
        .agg(
            F.count(F.lit(1)).alias("demand"),
            F.count_if(F.col(status) == served).alias("supply"),
        )
        .withColumn("gap", F.col("demand") - F.col("supply"))
    )


def event_rate(
    df: DataFrame, dims, outcome: str, positive: str, negative: str, null_level: str = "NULL"
) -> DataFrame:
    """Positives, negatives, total and rate in percent for every level of each dimension.

    Rows with another outcome are left out.  All dimensions are handled in
    one scan by unpivoting them to ``(dimension, level)``; a level with only
    one outcome gets a rate of 0 or 100.
    """
    dims = list(dims)
    kept = df.where(F.col(outcome).isin(positive, negative))
    long = kept.select(
        F.col(outcome),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(d).alias("dimension"),
                        F.coalesce(F.col(d).cast("string"), F.lit(null_level)).alias("level"),
                    )
                    for d in dims
                ]
            )
        ),
    )
    return (
        long.groupBy("dimension", "level")
        .agg(
            F.count_if(F.col(outcome) == positive).alias("n_positive"),
            F.count_if(F.col(outcome) == negative).alias("n_negative"),
        )
        .withColumn("n_total", F.col("n_positive") + F.col("n_negative"))
        .withColumn("rate_pct", F.col("n_positive") * F.lit(100.0) / F.col("n_total"))
    )


def tariff_revenue(counts: DataFrame, tariffs: DataFrame, code: str = "violation_code") -> DataFrame:
    """Count times fine per code, keeping tariffed codes that have no rows (count 0)."""
    return (
        tariffs.join(counts, on=code, how="left")
        .withColumn("n_tickets", F.coalesce(F.col("n_tickets"), F.lit(0)).cast("bigint"))
        .withColumn("revenue", (F.col("n_tickets") * F.col("fine")).cast("bigint"))
    )
