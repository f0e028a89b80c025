"""Profiling and data-quality operators.

Each profile is one scan: many per-column statistics are computed in a
single aggregate (or an unpivot followed by one grouped aggregate) and
reshaped into a long table with one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from caselab.operators.aggregate import unpivot_stats
from caselab.operators.quantiles import quantiles


def _numeric(df: DataFrame):
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _strings(df: DataFrame):
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def table_info(df: DataFrame) -> DataFrame:
    """Row count, and each column's position, Spark SQL type and non-NULL count."""
    fields = df.schema.fields
    stats = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("n_non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return stats.select(F.inline(F.array(*structs)), F.col("__rows").alias("n_rows"))


def describe_numeric(df: DataFrame, cols=None, percentiles=(0.25, 0.5, 0.75), exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, percentiles (linear interpolation) and max per column.

    ``exact=False`` swaps exact rank selection (some passes over the columns)
    for ``percentile_approx`` (none of its own).
    """
    cols = cols or _numeric(df)
    probs = list(percentiles)
    names = [f"p{int(round(p * 100))}" for p in probs]
    aggs, exactly = [], quantiles(df, cols, probs) if exact else []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`").cast("double")
        pct = F.lit(exactly[i][2]).cast("array<double>") if exact else F.percentile_approx(x, probs, 10_000).cast("array<double>")
        aggs += [
            F.count(x).alias(f"k{i}__n"),
            F.avg(x).alias(f"k{i}__mean"),
            F.stddev_samp(x).alias(f"k{i}__sd"),
            F.min(x).alias(f"k{i}__min"),
            pct.alias(f"k{i}__pct"),
            F.max(x).alias(f"k{i}__max"),
        ]
    row = df.agg(*aggs)
    row = row.select(
        *[
            F.col(f"k{i}__{f}")
            for i in range(len(cols))
            for f in ["n", "mean", "sd", "min", "max"]
        ],
        *[
            F.col(f"k{i}__pct")[j].alias(f"k{i}__{names[j]}")
            for i in range(len(cols))
            for j in range(len(probs))
        ],
    )
    long = unpivot_stats(row, [f"k{i}" for i in range(len(cols))], ["n", "mean", "sd", "min", *names, "max"])
    mapping = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(f"k{i}"), F.lit(c))])
    return long.withColumn("column_name", mapping[F.col("column_name")])


def describe_categorical(df: DataFrame, cols=None) -> DataFrame:
    """Non-NULL count, distinct count, most frequent value (ties: smallest) and its frequency.

    Columns are unpivoted to ``(column, value)`` and counted once; the top
    value comes from a ``min_by`` aggregate, so no column's values are ever
    gathered in one task.
    """
    cols = cols or _strings(df)
    long = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols])
        )
    ).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    prof = counts.groupBy("column_name").agg(
        F.sum("freq").alias("n"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min_by(F.struct("value", "freq"), F.struct((-F.col("freq")).alias("k"), F.col("value"))).alias("top"),
    )
    spine = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        spine.join(prof, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
            F.col("top.value").alias("top_value"),
            F.col("top.freq").cast("bigint").alias("top_freq"),
        )
    )


def _is_missing(df: DataFrame, c: str) -> Column:
    f = df.schema[c]
    x = F.col(f"`{c}`")
    if isinstance(f.dataType, (DoubleType, FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def null_profile(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """Missing count (NULL, or NaN in floating columns) and percentage of every column."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(_is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_missing")) for i, c in enumerate(cols)]
    out = row.select(F.inline(F.array(*structs)), F.col("__rows")).select(
        "column_name", "n_missing", (F.col("n_missing") * F.lit(100.0) / F.col("__rows")).alias("pct_missing")
    )
    return out.where(F.col("n_missing") > 0) if only_missing else out


def null_count(df: DataFrame, cols=None) -> Column:
    """Number of NULL fields in each row."""
    cols = cols or df.columns
    return reduce(lambda a, b: a + b, [F.col(f"`{c}`").isNull().cast("int") for c in cols])


def row_null_profile(df: DataFrame, limit: int = 5) -> DataFrame:
    """Rows by their number of NULL fields, and whether a 'at most ``limit`` missing' rule keeps them."""
    return (
        df.select(null_count(df).alias("n_nulls"))
        .groupBy("n_nulls")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.col("n_nulls").cast("int"), "n_rows", (F.col("n_nulls") <= limit).alias("kept_by_limit"))
    )


def distinct_profile(df: DataFrame, cols=None, approx: bool = False) -> DataFrame:
    """Distinct non-NULL values and NULL count per column, in one aggregate."""
    cols = cols or df.columns
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`")
        d = F.approx_count_distinct(x, 0.01) if approx else F.count_distinct(x)
        aggs += [d.alias(f"c{i}__n_distinct"), (F.count(F.lit(1)) - F.count(x)).alias(f"c{i}__n_null")]
    long = unpivot_stats(df.agg(*aggs), [f"c{i}" for i in range(len(cols))], ["n_distinct", "n_null"])
    mapping = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(f"c{i}"), F.lit(c))])
    return long.select(mapping[F.col("column_name")].alias("column_name"), "n_distinct", "n_null")


def candidate_keys(df: DataFrame) -> DataFrame:
    """Columns whose distinct lower-cased non-NULL values number as many as the rows."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`")
        if isinstance(df.schema[c].dataType, StringType):
            x = F.lower(x)
        aggs.append(F.count_distinct(x).alias(f"c{i}"))
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_distinct_lower")) for i, c in enumerate(cols)]
    return row.select(F.inline(F.array(*structs)), F.col("__rows").alias("n_rows")).select(
        "column_name", "n_rows", "n_distinct_lower", (F.col("n_distinct_lower") == F.col("n_rows")).alias("is_candidate_key")
    )


def rule_violations(df: DataFrame, rules: dict) -> DataFrame:
    """Per rule: rows where it is false, and rows where it is unknown (NULL input).

    ``rules`` maps rule names to boolean Columns under SQL three-valued logic.
    """
    aggs = []
    for i, (name, rule) in enumerate(rules.items()):
        aggs += [F.count_if(~rule).alias(f"r{i}__n_failed"), F.count_if(rule.isNull()).alias(f"r{i}__n_unknown")]
    long = unpivot_stats(df.agg(*aggs), [f"r{i}" for i in range(len(rules))], ["n_failed", "n_unknown"], "rule")
    mapping = F.create_map(*[x for i, n in enumerate(rules) for x in (F.lit(f"r{i}"), F.lit(n))])
    return long.select(mapping[F.col("rule")].alias("rule"), "n_failed", "n_unknown")


def all_rules(rules: dict) -> Column:
    """True when every rule holds, false when one fails, NULL when none fails but one is unknown."""
    return reduce(lambda a, b: a & b, list(rules.values()))


def violations_by_group(df: DataFrame, rules: dict, by) -> DataFrame:
    """Per group: rows, rows failing some rule, rows with an unknown verdict, valid rows and invalid share."""
    verdict = all_rules(rules)
    by = [by] if isinstance(by, str) else list(by)
    return (
        df.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(~verdict).alias("n_invalid"),
            F.count_if(verdict.isNull()).alias("n_unknown"),
        )
        .withColumn("n_valid", F.col("n_rows") - F.col("n_invalid") - F.col("n_unknown"))
        .withColumn("invalid_share", F.col("n_invalid") / F.col("n_rows"))
    )


def retention_report(df: DataFrame, keep: Column) -> DataFrame:
    """Rows before and after a filter, and the percentage kept and lost, in one scan."""
    return (
        df.agg(F.count(F.lit(1)).alias("n_before"), F.count_if(keep).alias("n_after"))
        .withColumn("pct_kept", F.col("n_after") * F.lit(100.0) / F.col("n_before"))
        .withColumn("pct_lost", F.lit(100.0) - F.col("pct_kept"))
    )
