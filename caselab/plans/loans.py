"""Consumer-loan default drivers: typing and cleaning, profiles, default rates, bands and distributions.

The cleaned table collapses exact repeats, trims and upper-cases text, and
turns text fields (term, rates, month-year dates, employment length) into
typed columns.  Default rates compare charged-off with fully-paid loans
only; every other status is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caselab.functions.bands import bucketize
from caselab.functions.time import month_year_to_date
from caselab.functions.text import try_cast, to_number
from caselab.operators.aggregate import event_rate
from caselab.operators.clean import drop_uninformative_columns, trim_percentiles
from caselab.operators.profile import describe_numeric, row_null_profile, table_info
from caselab.operators.stats import correlation_matrix, histogram, kernel_density
from caselab.operators.windows import share_within_group
from caselab.session import output_path
from caselab.sources.tables import read_table

# Layout of the raw loans table: (column, Spark SQL type), in file order.
RAW_LOAN_COLUMNS = [
    ("id", "bigint"),
    ("member_id", "bigint"),
    ("loan_amnt", "double"),
    ("term", "string"),
    ("int_rate", "string"),
    ("installment", "double"),
    ("grade", "string"),
    ("sub_grade", "string"),
    ("emp_length", "string"),
    ("home_ownership", "string"),
    ("annual_inc", "double"),
    ("verification_status", "string"),
    ("issue_d", "string"),
    ("loan_status", "string"),
    ("url", "string"),
    ("desc", "string"),
    ("purpose", "string"),
    ("title", "string"),
    ("addr_state", "string"),
    ("dti", "double"),
    ("earliest_cr_line", "string"),
    ("revol_bal", "double"),
    ("revol_util", "string"),
    ("out_prncp", "double"),
    ("out_prncp_inv", "double"),
    ("last_pymnt_d", "string"),
    ("next_pymnt_d", "string"),
    ("last_credit_pull_d", "string"),
    ("mths_since_last_record", "double"),
    ("pub_rec_bankruptcies", "double"),
    ("collections_12_mths_ex_med", "double"),
    ("acc_now_delinq", "double"),
    ("chargeoff_within_12_mths", "double"),
    ("delinq_amnt", "double"),
    ("tax_liens", "double"),
    ("annual_inc_joint", "double"),
    ("dti_joint", "double"),
]

CHARGED_OFF = "CHARGED OFF"
FULLY_PAID = "FULLY PAID"

# Month-year text columns turned into dates.
MONTH_YEAR_COLUMNS = {
    "issue_d": "issue_date",
    "earliest_cr_line": "earliest_cr_line",
    "last_pymnt_d": "last_pymnt_date",
    "next_pymnt_d": "next_pymnt_date",
    "last_credit_pull_d": "last_credit_pull_date",
}

# Columns of the cleaned analysis table, in order.
CLEAN_COLUMNS = [
    ("id", "bigint"),
    ("loan_amnt", "double"),
    ("term_months", "int"),
    ("int_rate_pct", "double"),
    ("installment", "double"),
    ("grade", "string"),
    ("sub_grade", "string"),
    ("emp_years", "int"),
    ("home_ownership", "string"),
    ("annual_inc", "double"),
    ("verification_status", "string"),
    ("issue_date", "date"),
    ("loan_status", "string"),
    ("purpose", "string"),
    ("addr_state", "string"),
    ("dti", "double"),
    ("earliest_cr_line", "date"),
    ("revol_bal", "double"),
    ("revol_util_pct", "double"),
    ("pub_rec_bankruptcies", "double"),
]

DIMENSIONS = [
    "grade",
    "sub_grade",
    "term_months",
    "emp_years",
    "home_ownership",
    "verification_status",
    "purpose",
    "addr_state",
]

# Attributes ranked as drivers of default.
DRIVERS = [
    "purpose",
    "term_months",
    "home_ownership",
    "grade",
    "verification_status",
    "pub_rec_bankruptcies",
    "emp_years",
    "int_rate_pct",
    "income_band",
]

# Default-rate bands of interest rates: (label, lower, upper), left-closed.
RATE_BANDS = [("Very Low", None, 8), ("Low", 8, 20), ("Mid", 20, 35), ("High", 35, 51), ("Very High", 51, None)]

# Right-closed annual income bands.
INCOME_BANDS = [
    ("20000-40000", 20000, 40000),
    ("40000-60000", 40000, 60000),
    ("60000-80000", 60000, 80000),
    ("over 80000", 80000, None),
]

NUMERIC_CORRELATION_COLUMNS = ["loan_amnt", "int_rate_pct", "installment", "annual_inc", "dti", "revol_bal", "revol_util_pct"]


def loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "loans")


def emp_years(c) -> F.Column:
    """Employment length in years: '< 1 year' is 0, '10+ years' 10, 'n/a' NULL."""
    v = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(v.startswith("<"), F.lit(0)).otherwise(try_cast(F.regexp_extract(v, r"(\d+)", 1), "int"))


def type_loans(df: DataFrame) -> DataFrame:
    """Distinct rows; text trimmed and upper-cased; numbers and dates parsed from text."""
    distinct = df.distinct()
    strings = [f.name for f in distinct.schema.fields if isinstance(f.dataType, StringType)]
    cased = distinct.withColumns({c: F.upper(F.trim(F.col(f"`{c}`"))) for c in strings})
    typed = cased.withColumns(
        {
            "term_months": try_cast(F.regexp_extract("term", r"(\d+)", 1), "int"),
            "int_rate_pct": to_number("int_rate"),
            "revol_util_pct": to_number("revol_util"),
            "emp_years": emp_years("emp_length"),
            **{new: month_year_to_date(old) for old, new in MONTH_YEAR_COLUMNS.items()},
        }
    )
    dropped_text = ["term", "int_rate", "revol_util", "emp_length"] + [
        old for old, new in MONTH_YEAR_COLUMNS.items() if old != new
    ]
    return typed.drop(*dropped_text)


def clean_loans(df: DataFrame) -> DataFrame:
    """The cleaned analysis columns (a fixed schema)."""
    # Without the free text, which only the written table keeps, telling repeats apart is cheap.
    source = {c for c, _ in CLEAN_COLUMNS} | set(MONTH_YEAR_COLUMNS) | {"term", "int_rate", "revol_util", "emp_length"}
    typed = type_loans(df.select([c for c in df.columns if c in source]))
    return typed.select(*[F.col(c).cast(t).alias(c) for c, t in CLEAN_COLUMNS])


def write_clean_loans(df: DataFrame, path: str) -> list:
    """Write the typed table minus uninformative columns; returns the dropped column names.

    Columns that are entirely NULL, over 90% NULL or hold one distinct
    non-NULL value are dropped, except the analysis columns.
    """
    typed = type_loans(df)
    kept, dropped = drop_uninformative_columns(typed, 0.9, keep=[c for c, _ in CLEAN_COLUMNS])
    kept.write.mode("overwrite").parquet(path)
    return dropped


def loan_clean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicated, typed loans: the cleaned table is written, and its analysis columns returned."""
    path = output_path(spark, "loan_clean", out_dir)
    write_clean_loans(loans(spark, base_dir), path)
    return spark.read.parquet(path).select(*[F.col(c).cast(t).alias(c) for c, t in CLEAN_COLUMNS])


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_loans(loans(spark, base_dir))


def _settled(df: DataFrame) -> DataFrame:
    return df.where(F.col("loan_status").isin(CHARGED_OFF, FULLY_PAID))


def default_rate_by_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charged-off and fully-paid counts and default rate per level of each attribute."""
    rates = event_rate(_clean(spark, base_dir), DIMENSIONS, "loan_status", CHARGED_OFF, FULLY_PAID)
    return rates.select(
        "dimension",
        "level",
        F.col("n_positive").alias("n_charged_off"),
        F.col("n_negative").alias("n_fully_paid"),
        "n_total",
        F.col("rate_pct").alias("default_rate_pct"),
    )


def _default_counts(df: DataFrame, key) -> DataFrame:
    return df.groupBy(*([key] if isinstance(key, str) else key)).agg(
        F.count_if(F.col("loan_status") == CHARGED_OFF).alias("n_charged_off"),
        F.count_if(F.col("loan_status") == FULLY_PAID).alias("n_fully_paid"),
    ).withColumn(
        "default_rate_pct", F.col("n_charged_off") * F.lit(100.0) / (F.col("n_charged_off") + F.col("n_fully_paid"))
    )


def interest_rate_risk_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct interest rates banded by their default rate; unweighted mean rate per band."""
    settled = _settled(_clean(spark, base_dir)).where(F.col("int_rate_pct").isNotNull())
    per_rate = _default_counts(settled, "int_rate_pct")
    edges = [b[1] for b in RATE_BANDS] + [None]
    band = bucketize("default_rate_pct", edges, [b[0] for b in RATE_BANDS], closed="left")
    return (
        per_rate.withColumn("band", band)
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("n_rates"), F.avg("int_rate_pct").alias("mean_int_rate"))
    )


def loan_status_share_by_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage of each status within each grade."""
    counts = _clean(spark, base_dir).groupBy("grade", "loan_status").agg(F.count(F.lit(1)).alias("n_loans"))
    return share_within_group(counts, "grade", "n_loans", "pct_of_grade")


def loan_income_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default counts and rate per right-closed income band (incomes up to 20000 have none)."""
    edges = [b[1] for b in INCOME_BANDS] + [None]
    band = bucketize("annual_inc", edges, [b[0] for b in INCOME_BANDS], closed="right", open_ends=False)
    settled = _settled(_clean(spark, base_dir)).withColumn("income_band", band).where(F.col("income_band").isNotNull())
    return _default_counts(settled, "income_band").select(
        "income_band", "n_charged_off", "n_fully_paid", "default_rate_pct"
    )


def loan_purpose_grade_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate of each loan purpose within each grade."""
    counts = _default_counts(_settled(_clean(spark, base_dir)), ["grade", "purpose"])
    total = F.col("n_charged_off") + F.col("n_fully_paid")
    return counts.select("grade", "purpose", "n_charged_off", "n_fully_paid", total.alias("n_total"), "default_rate_pct")


def loan_driver_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan attributes by how strongly they go with default: the root of chi-square over loans."""
    edges = [b[1] for b in INCOME_BANDS] + [None]
    band = bucketize("annual_inc", edges, [b[0] for b in INCOME_BANDS], closed="right", open_ends=False)
    settled = _settled(_clean(spark, base_dir)).withColumns({"income_band": band, "int_rate_pct": F.floor("int_rate_pct")})
    levels = F.inline(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("level")) for c in DRIVERS]))
    bad, good = F.col("n_charged_off"), F.col("n_fully_paid")
    counts = _default_counts(settled.select("loan_status", levels), ["attribute", "level"]).drop("default_rate_pct")
    whole = counts.groupBy("attribute").agg(F.count("*").alias("n_levels"), F.sum(bad).alias("all_bad"), F.sum(good).alias("all_good"))
    loans_, part = F.col("all_bad") + F.col("all_good"), bad + good

    def cell(count, outcome):
        expected = part * outcome / loans_
        return F.when(expected > 0, (count - expected) ** 2 / expected).otherwise(0.0)

    chi = F.sum(cell(bad, F.col("all_bad")) + cell(good, F.col("all_good")))
    ranked = counts.join(whole, "attribute").groupBy("attribute", "n_levels", "all_bad", "all_good").agg(chi.alias("chi"))
    strength = F.when(F.least("all_bad", "all_good", F.col("n_levels") - 1) > 0, F.sqrt(F.col("chi") / loans_)).otherwise(0.0)
    order = Window.orderBy(F.col("strength").desc(), "attribute")  # one row per attribute
    return ranked.select("attribute", "n_levels", strength.alias("strength")).withColumn("driver_rank", F.row_number().over(order))


def loan_income_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans with income between its 5th and 95th percentiles (inclusive), with the bounds."""
    kept, (p5, p95) = trim_percentiles(_clean(spark, base_dir), "annual_inc", 0.05, 0.95)
    return kept.select("id", "annual_inc", "loan_status", F.lit(p5).cast("double").alias("p5"), F.lit(p95).cast("double").alias("p95"))


def loan_numeric_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the main numeric attributes (all ordered pairs)."""
    return correlation_matrix(_clean(spark, base_dir), NUMERIC_CORRELATION_COLUMNS)


def loan_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every numeric column of the raw table."""
    return describe_numeric(loans(spark, base_dir)).select(
        "column_name", "n", "mean", "sd", "min", "p25", "p50", "p75", "max"
    )


def loan_row_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows by number of missing fields, and whether a five-missing limit keeps them."""
    return row_null_profile(loans(spark, base_dir), 5)


def loan_table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, type and non-NULL count of each raw column, with the row count."""
    return table_info(loans(spark, base_dir))


def loan_amount_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins of loan amount over distinct loans."""
    return histogram(loans(spark, base_dir).select("id", "loan_amnt").distinct(), "loan_amnt", 10)


def income_density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of income on a 200-point grid, per settled loan outcome."""
    d = loans(spark, base_dir).select("id", "annual_inc", "loan_status").distinct().withColumn("loan_status", F.upper(F.col("loan_status")))
    d = d.where(F.col("loan_status").isin(CHARGED_OFF, FULLY_PAID))
    return kernel_density(d, "annual_inc", "loan_status", 200)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``loans``.

_MONTHS = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"


def _month_year_sql(c: str) -> str:
    v = f"upper(trim({c}))"
    return (
        f"CASE WHEN regexp_full_match({v}, '[A-Z]{{3}}-[0-9]{{2}}') AND list_position({_MONTHS}, substr({v}, 1, 3)) IS NOT NULL "
        f"THEN make_date(CASE WHEN CAST(substr({v}, 5, 2) AS INT) >= 69 THEN 1900 ELSE 2000 END + CAST(substr({v}, 5, 2) AS INT), "
        f"list_position({_MONTHS}, substr({v}, 1, 3)), 1) END"
    )


LOAN_PURPOSE_GRADE_DEFAULT_SQL = """
WITH d AS (SELECT DISTINCT id, upper(trim(grade)) AS grade, upper(trim(purpose)) AS purpose, upper(trim(loan_status)) AS s FROM loans)
SELECT grade, purpose, count(*) FILTER (WHERE s = 'CHARGED OFF') AS n_charged_off, count(*) FILTER (WHERE s = 'FULLY PAID') AS n_fully_paid,
       count(*) AS n_total, 100.0 * count(*) FILTER (WHERE s = 'CHARGED OFF') / count(*) AS default_rate_pct
FROM d WHERE s IN ('CHARGED OFF', 'FULLY PAID') GROUP BY ALL"""

LOAN_CLEAN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM loans)
SELECT id, loan_amnt,
       TRY_CAST(regexp_extract(term, '(\\d+)', 1) AS INT) AS term_months,
       TRY_CAST(trim(replace(int_rate, '%', '')) AS DOUBLE) AS int_rate_pct,
       installment, upper(trim(grade)) AS grade, upper(trim(sub_grade)) AS sub_grade,
       CASE WHEN starts_with(upper(trim(emp_length)), '<') THEN 0
            ELSE TRY_CAST(regexp_extract(emp_length, '(\\d+)', 1) AS INT) END AS emp_years,
       upper(trim(home_ownership)) AS home_ownership, annual_inc, upper(trim(verification_status)) AS verification_status,
       {_month_year_sql('issue_d')} AS issue_date,
       upper(trim(loan_status)) AS loan_status, upper(trim(purpose)) AS purpose, upper(trim(addr_state)) AS addr_state,
       dti, {_month_year_sql('earliest_cr_line')} AS earliest_cr_line, revol_bal,
       TRY_CAST(trim(replace(revol_util, '%', '')) AS DOUBLE) AS revol_util_pct, pub_rec_bankruptcies
FROM d"""

_SETTLED_SQL = f"(SELECT * FROM ({LOAN_CLEAN_SQL}) WHERE loan_status IN ('CHARGED OFF', 'FULLY PAID'))"

DEFAULT_RATE_BY_DIMENSION_SQL = f"""
WITH s AS {_SETTLED_SQL},
l AS ({' UNION ALL '.join(f"SELECT '{d}' AS dimension, coalesce(CAST({d} AS VARCHAR), 'NULL') AS level, loan_status FROM s" for d in DIMENSIONS)})
SELECT dimension, level, count(*) FILTER (WHERE loan_status = 'CHARGED OFF') AS n_charged_off,
       count(*) FILTER (WHERE loan_status = 'FULLY PAID') AS n_fully_paid, count(*) AS n_total,
       100.0 * count(*) FILTER (WHERE loan_status = 'CHARGED OFF') / count(*) AS default_rate_pct
FROM l GROUP BY 1, 2"""

INTEREST_RATE_RISK_BANDS_SQL = f"""
WITH r AS (SELECT int_rate_pct, 100.0 * count(*) FILTER (WHERE loan_status = 'CHARGED OFF') / count(*) AS rate
           FROM {_SETTLED_SQL} WHERE int_rate_pct IS NOT NULL GROUP BY 1)
SELECT CASE WHEN rate < 8 THEN 'Very Low' WHEN rate < 20 THEN 'Low' WHEN rate < 35 THEN 'Mid'
            WHEN rate < 51 THEN 'High' ELSE 'Very High' END AS band,
       count(*) AS n_rates, avg(int_rate_pct) AS mean_int_rate
FROM r GROUP BY 1"""

LOAN_STATUS_SHARE_BY_GRADE_SQL = f"""
SELECT grade, loan_status, count(*) AS n_loans, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY grade) AS pct_of_grade
FROM ({LOAN_CLEAN_SQL}) GROUP BY 1, 2"""

LOAN_INCOME_BANDS_SQL = f"""
WITH b AS (SELECT CASE WHEN annual_inc > 20000 AND annual_inc <= 40000 THEN '20000-40000'
                       WHEN annual_inc > 40000 AND annual_inc <= 60000 THEN '40000-60000'
                       WHEN annual_inc > 60000 AND annual_inc <= 80000 THEN '60000-80000'
                       WHEN annual_inc > 80000 THEN 'over 80000' END AS income_band, loan_status FROM {_SETTLED_SQL})
SELECT income_band, count(*) FILTER (WHERE loan_status = 'CHARGED OFF') AS n_charged_off,
       count(*) FILTER (WHERE loan_status = 'FULLY PAID') AS n_fully_paid,
       100.0 * count(*) FILTER (WHERE loan_status = 'CHARGED OFF') / count(*) AS default_rate_pct
FROM b WHERE income_band IS NOT NULL GROUP BY 1"""

LOAN_INCOME_TRIM_SQL = f"""
WITH c AS ({LOAN_CLEAN_SQL}),
p AS (SELECT quantile_cont(annual_inc, 0.05) AS p5, quantile_cont(annual_inc, 0.95) AS p95 FROM c WHERE annual_inc IS NOT NULL)
SELECT id, annual_inc, loan_status, p5, p95 FROM c, p WHERE annual_inc BETWEEN p5 AND p95"""

LOAN_ROW_NULL_PROFILE_SQL = """
WITH n AS (SELECT {nulls} AS n_nulls FROM loans)
SELECT CAST(n_nulls AS INT) AS n_nulls, count(*) AS n_rows, n_nulls <= 5 AS kept_by_limit FROM n GROUP BY n_nulls""".format(
    nulls=" + ".join(f'CAST("{c}" IS NULL AS INT)' for c, _ in RAW_LOAN_COLUMNS)
)

LOAN_TABLE_INFO_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count(\"{c}\") AS n_non_null, "
    f"count(*) AS n_rows FROM loans"
    for i, (c, t) in enumerate(RAW_LOAN_COLUMNS)
)

LOAN_NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(\"{c}\") AS n, avg(\"{c}\") AS mean, stddev_samp(\"{c}\") AS sd, "
    f"CAST(min(\"{c}\") AS DOUBLE) AS min, quantile_cont(\"{c}\", 0.25) AS p25, quantile_cont(\"{c}\", 0.5) AS p50, "
    f"quantile_cont(\"{c}\", 0.75) AS p75, CAST(max(\"{c}\") AS DOUBLE) AS max FROM loans"
    for c, t in RAW_LOAN_COLUMNS
    if t in ("bigint", "int", "double")
)

LOAN_AMOUNT_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM loans), v AS (SELECT loan_amnt AS x FROM d WHERE loan_amnt IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10 AS w FROM v),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(CAST(floor((x - s.lo) / s.w) AS INT) + 1, 10) END AS bin FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY 1)
SELECT CAST(g.bin AS INT) AS bin, s.lo + (g.bin - 1) * s.w AS bin_lo, s.lo + g.bin * s.w AS bin_hi, coalesce(c.n, 0) AS n
FROM (SELECT range AS bin FROM range(1, 11)) g CROSS JOIN s LEFT JOIN c USING (bin)"""

INCOME_DENSITY_CURVE_SQL = """
WITH d AS (SELECT DISTINCT * FROM loans),
v AS (SELECT upper(loan_status) AS loan_status, annual_inc AS x FROM d
      WHERE upper(loan_status) IN ('CHARGED OFF', 'FULLY PAID') AND annual_inc IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
h AS (SELECT loan_status, count(*) AS n, 1.06 * stddev_samp(x) * pow(count(*), -0.2) AS h FROM v GROUP BY 1),
g AS (SELECT range AS grid_index, r.lo + range * (r.hi - r.lo) / 199 AS gx FROM range(200), r)
SELECT v.loan_status, CAST(g.grid_index AS INT) AS grid_index, g.gx AS x,
       CASE WHEN any_value(h.h) > 0 THEN
         sum(exp(-0.5 * pow((g.gx - v.x) / h.h, 2)) / (h.h * sqrt(2 * pi()))) / any_value(h.n) END AS density
FROM v JOIN h USING (loan_status) CROSS JOIN g GROUP BY v.loan_status, g.grid_index, g.gx"""

LOAN_NUMERIC_CORRELATIONS_SQL = """
WITH c AS ({clean}) SELECT * FROM ({pairs})""".format(
    clean=LOAN_CLEAN_SQL,
    pairs=" UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
        + (
            f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
            if a == b
            else f"CASE WHEN stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({a}, {b}) END"
        )
        + f" AS corr, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_pairs FROM c"
        for a in NUMERIC_CORRELATION_COLUMNS
        for b in NUMERIC_CORRELATION_COLUMNS
    ),
)
