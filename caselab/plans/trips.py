"""Taxi-trip audit, clean load and trip metrics.

One named rule set drives the audit (failures per rule, verdicts per
vendor) and the clean load, so the two cannot drift apart.  Rules follow
SQL three-valued logic: a rule reading a NULL is unknown, and an unknown
row is neither counted as bad nor kept.  Metrics read the valid rows of the
raw table directly (the same filter the clean load applies), so they need
no intermediate table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselab.functions.bands import bucketize
from caselab.functions.time import rate_per_hour
from caselab.operators.profile import all_rules, retention_report, rule_violations, violations_by_group
from caselab.operators.quantiles import quantiles
from caselab.operators.windows import running_total
from caselab.session import output_path
from caselab.sources.files import declare_text_table, write_partitioned_orc
from caselab.sources.tables import read_table

# Declared layout of raw trip files (17 columns).
TRIP_SCHEMA = (
    "vendorid INT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count INT, trip_distance DOUBLE, ratecodeid INT, store_and_fwd_flag STRING, "
    "pulocationid INT, dolocationid INT, payment_type INT, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, total_amount DOUBLE"
)
TRIP_COLUMNS = [f.strip().split(" ")[0] for f in TRIP_SCHEMA.split(",")]

# The study period: pickups and drop-offs in November and December 2017.
PERIOD_START = "2017-11-01 00:00:00"
PERIOD_END = "2018-01-01 00:00:00"

# Allowed values of the fixed surcharges.
EXTRA_ALLOWED = (0.0, 0.5, 1.0)
MTA_TAX_ALLOWED = (0.0, 0.5)
IMPROVEMENT_SURCHARGE_ALLOWED = (0.0, 0.3)

CASH = 2


def _ts(text: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def trip_rules() -> dict[str, Column]:
    """The validity rules of a trip row, by name."""
    start, end = _ts(PERIOD_START), _ts(PERIOD_END)
    pick, drop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    rules = {
        "pickup_in_period": (pick >= start) & (pick < end),
        "dropoff_in_period": (drop >= start) & (drop < end),
        "pickup_not_after_dropoff": pick <= drop,
        "passenger_count_1_6": F.col("passenger_count").between(1, 6),
        "ratecodeid_1_6": F.col("ratecodeid").between(1, 6),
        "payment_type_1_6": F.col("payment_type").between(1, 6),
    }
    for c in ["trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]:
        rules[f"{c}_nonneg"] = F.col(c) >= 0
    rules["extra_allowed"] = F.col("extra").isin(*EXTRA_ALLOWED)
    rules["mta_tax_allowed"] = F.col("mta_tax").isin(*MTA_TAX_ALLOWED)
    rules["improvement_surcharge_allowed"] = F.col("improvement_surcharge").isin(*IMPROVEMENT_SURCHARGE_ALLOWED)
    return rules


def is_valid() -> Column:
    return all_rules(trip_rules())


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trips")


def declare_trip_table(spark: SparkSession, name: str, location: str) -> None:
    """Bind the table ``name`` to raw trip text files in month folders such as ``pickup_period=2017-11``.

    ``open_text_table`` gives its rows, those of folders added later included.
    """
    declare_text_table(spark, name, TRIP_SCHEMA, location, "pickup_period")


def valid_trips(df: DataFrame) -> DataFrame:
    """Rows for which every rule is true (failing and unknown rows are dropped)."""
    return df.where(is_valid())


def with_partitions(df: DataFrame) -> DataFrame:
    return df.select(
        *TRIP_COLUMNS,
        F.month("tpep_pickup_datetime").cast("int").alias("month"),
        F.dayofmonth("tpep_pickup_datetime").cast("int").alias("day"),
    )


def clean_load(df: DataFrame, path: str) -> None:
    """Write the valid rows as Snappy ORC partitioned by pickup month and day."""
    write_partitioned_orc(with_partitions(valid_trips(df)), path, ("month", "day"))


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    # The layout is declared, as there is no file to take it from without any valid trip.
    return spark.read.schema(f"{TRIP_SCHEMA}, month INT, day INT").orc(path)


def trip_clean_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean partitioned trip table: written as ORC, then read back."""
    path = output_path(spark, "trip_clean_load", out_dir)
    clean_load(trips(spark, base_dir), path)
    return read_clean(spark, path)


def trip_rule_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule: raw rows failing it and rows it cannot judge because of NULLs."""
    return rule_violations(trips(spark, base_dir), trip_rules())


def trip_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vendor: rows, invalid rows, unknown-verdict rows, valid rows and invalid share."""
    return violations_by_group(trips(spark, base_dir), trip_rules(), "vendorid").select(
        "vendorid", "n_rows", "n_invalid", "n_unknown", "n_valid", "invalid_share"
    )


def trip_retention_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before and after cleaning, with the percentage kept and lost."""
    return retention_report(trips(spark, base_dir), is_valid())


def trip_period_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trips per pickup year and month."""
    t = trips(spark, base_dir)
    return t.groupBy(
        F.year("tpep_pickup_datetime").cast("int").alias("pickup_year"),
        F.month("tpep_pickup_datetime").cast("int").alias("pickup_month"),
    ).agg(F.count(F.lit(1)).alias("n_trips"))


def trip_fare_by_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trips, mean fare and mean total amount per vendor."""
    return (
        valid_trips(trips(spark, base_dir))
        .groupBy("vendorid")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("total_amount").alias("avg_total"),
        )
    )


def trip_fare_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fare of valid trips per pickup month, and how far it lies above the other month's."""
    month = F.month("tpep_pickup_datetime").cast("int").alias("month")
    by = valid_trips(trips(spark, base_dir)).groupBy(month).agg(F.count("*").alias("n_trips"), F.avg("fare_amount").alias("mean"))
    other = by.select((F.lit(23) - F.col("month")).alias("month"), F.col("mean").alias("other"))  # 11 and 12
    above = F.when(F.col("other") != 0, F.lit(100.0) * (F.col("mean") / F.col("other") - 1))
    return by.join(other, "month", "left").select("month", "n_trips", F.round("mean", 2).alias("avg_fare"), F.round(above, 2).alias("pct_above_other"))


def trip_payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of valid trips and mean tip per payment type; cash tips are not recorded."""
    by = valid_trips(trips(spark, base_dir)).groupBy("payment_type").agg(F.count("*").alias("n_trips"), F.avg("tip_amount").alias("tip"))
    share = F.col("n_trips") / F.sum("n_trips").over(Window.partitionBy())  # one row per payment type
    tip = F.when(~F.col("payment_type").eqNullSafe(F.lit(CASH)), F.col("tip"))
    return by.select("payment_type", "n_trips", share.alias("trip_share"), tip.alias("mean_tip"))


def _pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL when either is constant."""
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    return F.try_divide(F.covar_samp(xx, yy), F.nullif(F.stddev_samp(xx) * F.stddev_samp(yy), F.lit(0.0)))


def trip_party_tips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Solo versus group trips, and tips against party size (non-cash trips only)."""
    v = valid_trips(trips(spark, base_dir))
    non_cash = F.col("payment_type") != CASH
    pc, tip = F.col("passenger_count"), F.col("tip_amount")
    return v.agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(pc == 1).alias("n_solo"),
        F.count_if(pc > 1).alias("n_group"),
        (F.count_if(pc == 1) * F.lit(100.0) / F.count(F.lit(1))).alias("solo_percent"),
        _pearson(F.when(non_cash, pc), F.when(non_cash, tip)).alias("tip_corr"),
        F.avg(F.when(non_cash & (pc == 1), tip)).alias("avg_tip_solo"),
        F.avg(F.when(non_cash & (pc > 1), tip)).alias("avg_tip_group"),
    )


def trip_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and exact quartiles of fare (all valid trips) and tip (non-cash valid trips)."""
    v = valid_trips(trips(spark, base_dir))
    tip = F.when(F.col("payment_type") != CASH, F.col("tip_amount"))
    amounts = v.select("fare_amount", tip.alias("tip_amount"))
    (_, _, fares), (_, _, tips) = quantiles(amounts, ["fare_amount", "tip_amount"], [0.25, 0.5, 0.75])
    row = v.agg(
        F.count("fare_amount").alias("fn"),
        F.avg("fare_amount").alias("fm"),
        F.lit(fares).cast("array<double>").alias("fp"),
        F.count(tip).alias("tn"),
        F.avg(tip).alias("tm"),
        F.lit(tips).cast("array<double>").alias("tp"),
    )

    def rec(name, n, m, p):
        return F.struct(
            F.lit(name).alias("measure"),
            F.col(n).alias("n"),
            F.col(m).alias("mean"),
            F.col(p)[0].alias("p25"),
            F.col(p)[1].alias("p50"),
            F.col(p)[2].alias("p75"),
        )

    return row.select(F.inline(F.array(rec("fare_amount", "fn", "fm", "fp"), rec("tip_amount", "tn", "tm", "tp"))))


def approx_trip_amount_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of fare, tip and distance over valid trips, in one pass.

    ``percentile_approx`` keeps a bounded sketch per column, so memory does
    not grow with the data; the rank error is at most ``n / accuracy``.
    """
    v = valid_trips(trips(spark, base_dir))
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    measures = ["fare_amount", "tip_amount", "trip_distance"]
    row = v.agg(*[F.percentile_approx(F.col(m), probs, accuracy).alias(m) for m in measures])
    structs = [
        F.struct(F.lit(m).alias("measure"), F.lit(q).alias("q"), F.col(m)[i].cast("double").alias("value"))
        for m in measures
        for i, q in enumerate(probs)
    ]
    return row.select(F.inline(F.array(*structs)))


def trip_extra_charge_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraction of valid trips with a positive extra charge."""
    v = valid_trips(trips(spark, base_dir))
    return v.agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_if(F.col("extra") > 0).alias("n_with_extra")
    ).withColumn("extra_share", F.col("n_with_extra") / F.col("n_trips"))


# Left-closed tip buckets: (label, lower bound, upper bound or None).
TIP_BUCKETS = [
    ("Bucket_0_5", 0, 5),
    ("Bucket_5_10", 5, 10),
    ("Bucket_10_15", 10, 15),
    ("Bucket_15_20", 15, 20),
    ("Bucket_above_20", 20, None),
]


def trip_tip_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trips (cash included) per tip bucket and each bucket's share."""
    v = valid_trips(trips(spark, base_dir))
    edges = [b[1] for b in TIP_BUCKETS] + [None]
    labels = [b[0] for b in TIP_BUCKETS]
    bucket = bucketize("tip_amount", edges, labels, closed="left", open_ends=False)
    counts = v.groupBy(bucket.alias("tip_bucket")).agg(F.count(F.lit(1)).alias("n_trips"))
    total = F.sum("n_trips").over(Window.partitionBy())
    return (
        counts.withColumn("n_total", total)
        .where(F.col("tip_bucket").isNotNull())
        .withColumn("share", F.col("n_trips") / F.col("n_total"))
    )


def speed_segments() -> list[tuple[str, Column]]:
    """Speed segments by pickup date: two months, two holidays and the whole period."""
    day = F.to_date("tpep_pickup_datetime")
    return [
        ("november", F.month("tpep_pickup_datetime") == 11),
        ("december", F.month("tpep_pickup_datetime") == 12),
        ("2017-12-25", day == F.lit("2017-12-25").cast("date")),
        ("2017-12-31", day == F.lit("2017-12-31").cast("date")),
        ("overall", F.lit(True)),
    ]


def trip_speed_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per-trip speed (mph) per segment, and its difference from the overall mean."""
    v = valid_trips(trips(spark, base_dir)).withColumn(
        "speed", rate_per_hour("trip_distance", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    )
    segments = speed_segments()
    aggs = []
    for i, (_, cond) in enumerate(segments):
        s = F.when(cond, F.col("speed"))
        aggs += [F.count(s).alias(f"n{i}"), F.avg(s).alias(f"a{i}")]
    row = v.agg(*aggs)
    overall = len(segments) - 1
    structs = [
        F.struct(
            F.lit(name).alias("segment"),
            F.col(f"n{i}").alias("n_trips"),
            F.col(f"a{i}").alias("avg_speed_mph"),
            (F.col(f"a{i}") - F.col(f"a{overall}")).alias("diff_from_overall"),
        )
        for i, (name, _) in enumerate(segments)
    ]
    return row.select(F.inline(F.array(*structs)))


def trip_hot_zone_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trips, revenue and mean fare per pickup zone, with each zone's trip share."""
    v = valid_trips(trips(spark, base_dir))
    z = v.groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_fare"),
    )
    return z.withColumn("trip_share", F.col("n_trips") / F.sum("n_trips").over(Window.partitionBy()))


def trip_daily_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trips per pickup date, running total and running share."""
    v = valid_trips(trips(spark, base_dir))
    daily = v.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(F.count(F.lit(1)).alias("n_trips"))
    daily = daily.withColumn("_k", F.unix_date("pickup_date"))
    cum = running_total(daily, "_k", ["n_trips"])
    return cum.select(
        "pickup_date",
        "n_trips",
        F.col("n_trips_cum").alias("cum_trips"),
        (F.col("n_trips_cum") / F.sum("n_trips").over(Window.partitionBy())).alias("cum_share"),
    )


def trip_distance_fare_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of valid trips per (1-mile distance bin, 5-dollar fare bin); top bins open."""
    v = valid_trips(trips(spark, base_dir))
    return v.groupBy(
        F.least(F.floor("trip_distance"), F.lit(30)).cast("int").alias("dist_bin"),
        F.least(F.floor(F.col("fare_amount") / 5), F.lit(40)).cast("int").alias("fare_bin"),
    ).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``trips``.

TRIP_RULES_SQL = [
    ("pickup_in_period", f"tpep_pickup_datetime >= TIMESTAMP '{PERIOD_START}' AND tpep_pickup_datetime < TIMESTAMP '{PERIOD_END}'"),
    ("dropoff_in_period", f"tpep_dropoff_datetime >= TIMESTAMP '{PERIOD_START}' AND tpep_dropoff_datetime < TIMESTAMP '{PERIOD_END}'"),
    ("pickup_not_after_dropoff", "tpep_pickup_datetime <= tpep_dropoff_datetime"),
    ("passenger_count_1_6", "passenger_count BETWEEN 1 AND 6"),
    ("ratecodeid_1_6", "ratecodeid BETWEEN 1 AND 6"),
    ("payment_type_1_6", "payment_type BETWEEN 1 AND 6"),
    ("trip_distance_nonneg", "trip_distance >= 0"),
    ("fare_amount_nonneg", "fare_amount >= 0"),
    ("tip_amount_nonneg", "tip_amount >= 0"),
    ("tolls_amount_nonneg", "tolls_amount >= 0"),
    ("total_amount_nonneg", "total_amount >= 0"),
    ("extra_allowed", "extra IN (0.0::DOUBLE, 0.5::DOUBLE, 1.0::DOUBLE)"),
    ("mta_tax_allowed", "mta_tax IN (0.0::DOUBLE, 0.5::DOUBLE)"),
    ("improvement_surcharge_allowed", "improvement_surcharge IN (0.0::DOUBLE, 0.3::DOUBLE)"),
]
VALID_TRIP_SQL = " AND ".join(f"({e})" for _, e in TRIP_RULES_SQL)
VALID_TRIPS_SQL = f"(SELECT * FROM trips WHERE {VALID_TRIP_SQL})"

TRIP_CLEAN_LOAD_SQL = f"""
SELECT *, CAST(month(tpep_pickup_datetime) AS INT) AS month, CAST(day(tpep_pickup_datetime) AS INT) AS day
FROM {VALID_TRIPS_SQL}"""

TRIP_RULE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS rule, count(*) FILTER (WHERE NOT ({e})) AS n_failed, "
    f"count(*) FILTER (WHERE ({e}) IS NULL) AS n_unknown FROM trips"
    for n, e in TRIP_RULES_SQL
)

TRIP_QUALITY_AUDIT_SQL = f"""
WITH v AS (SELECT vendorid, ({VALID_TRIP_SQL}) AS ok FROM trips)
SELECT vendorid, count(*) AS n_rows, count(*) FILTER (WHERE NOT ok) AS n_invalid,
       count(*) FILTER (WHERE ok IS NULL) AS n_unknown, count(*) FILTER (WHERE ok) AS n_valid,
       count(*) FILTER (WHERE NOT ok) / count(*) AS invalid_share
FROM v GROUP BY vendorid"""

TRIP_RETENTION_REPORT_SQL = f"""
SELECT count(*) AS n_before, count(*) FILTER (WHERE {VALID_TRIP_SQL}) AS n_after,
       100.0 * count(*) FILTER (WHERE {VALID_TRIP_SQL}) / count(*) AS pct_kept,
       100.0 - 100.0 * count(*) FILTER (WHERE {VALID_TRIP_SQL}) / count(*) AS pct_lost
FROM trips"""

TRIP_PERIOD_COUNTS_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INT) AS pickup_year, CAST(month(tpep_pickup_datetime) AS INT) AS pickup_month,
       count(*) AS n_trips FROM trips GROUP BY 1, 2"""

TRIP_FARE_BY_VENDOR_SQL = f"""
SELECT vendorid, count(*) AS n_trips, avg(fare_amount) AS avg_fare, avg(total_amount) AS avg_total
FROM {VALID_TRIPS_SQL} GROUP BY vendorid"""

TRIP_PARTY_TIPS_SQL = f"""
SELECT count(*) AS n_trips, count(*) FILTER (WHERE passenger_count = 1) AS n_solo,
       count(*) FILTER (WHERE passenger_count > 1) AS n_group,
       100.0 * count(*) FILTER (WHERE passenger_count = 1) / count(*) AS solo_percent,
       CASE WHEN stddev_samp(passenger_count) FILTER (WHERE payment_type <> 2) = 0
              OR stddev_samp(tip_amount) FILTER (WHERE payment_type <> 2) = 0 THEN NULL
            ELSE corr(passenger_count, tip_amount) FILTER (WHERE payment_type <> 2) END AS tip_corr,
       avg(tip_amount) FILTER (WHERE payment_type <> 2 AND passenger_count = 1) AS avg_tip_solo,
       avg(tip_amount) FILTER (WHERE payment_type <> 2 AND passenger_count > 1) AS avg_tip_group
FROM {VALID_TRIPS_SQL}"""

TRIP_AMOUNT_QUANTILES_SQL = f"""
SELECT 'fare_amount' AS measure, count(fare_amount) AS n, avg(fare_amount) AS mean,
       quantile_cont(fare_amount, 0.25) AS p25, quantile_cont(fare_amount, 0.5) AS p50,
       quantile_cont(fare_amount, 0.75) AS p75 FROM {VALID_TRIPS_SQL}
UNION ALL
SELECT 'tip_amount', count(tip_amount), avg(tip_amount), quantile_cont(tip_amount, 0.25),
       quantile_cont(tip_amount, 0.5), quantile_cont(tip_amount, 0.75)
FROM {VALID_TRIPS_SQL} WHERE payment_type <> 2"""

TRIP_EXTRA_CHARGE_SHARE_SQL = f"""
SELECT count(*) AS n_trips, count(*) FILTER (WHERE extra > 0) AS n_with_extra,
       count(*) FILTER (WHERE extra > 0) / count(*) AS extra_share FROM {VALID_TRIPS_SQL}"""

TRIP_TIP_BUCKETS_SQL = f"""
WITH b AS (SELECT CASE WHEN tip_amount >= 0 AND tip_amount < 5 THEN 'Bucket_0_5'
                       WHEN tip_amount >= 5 AND tip_amount < 10 THEN 'Bucket_5_10'
                       WHEN tip_amount >= 10 AND tip_amount < 15 THEN 'Bucket_10_15'
                       WHEN tip_amount >= 15 AND tip_amount < 20 THEN 'Bucket_15_20'
                       WHEN tip_amount >= 20 THEN 'Bucket_above_20' END AS tip_bucket
           FROM {VALID_TRIPS_SQL}),
c AS (SELECT tip_bucket, count(*) AS n_trips FROM b GROUP BY 1)
SELECT tip_bucket, n_trips, CAST((SELECT count(*) FROM b) AS BIGINT) AS n_total,
       n_trips / (SELECT count(*) FROM b) AS share
FROM c WHERE tip_bucket IS NOT NULL"""

TRIP_SPEED_COMPARISON_SQL = f"""
WITH s AS (SELECT tpep_pickup_datetime AS p,
                  trip_distance / NULLIF(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 / 3600.0, 0) AS speed
           FROM {VALID_TRIPS_SQL}),
seg AS (
  SELECT 'november' AS segment, count(speed) AS n_trips, avg(speed) AS avg_speed_mph FROM s WHERE month(p) = 11
  UNION ALL SELECT 'december', count(speed), avg(speed) FROM s WHERE month(p) = 12
  UNION ALL SELECT '2017-12-25', count(speed), avg(speed) FROM s WHERE CAST(p AS DATE) = DATE '2017-12-25'
  UNION ALL SELECT '2017-12-31', count(speed), avg(speed) FROM s WHERE CAST(p AS DATE) = DATE '2017-12-31'
  UNION ALL SELECT 'overall', count(speed), avg(speed) FROM s)
SELECT segment, n_trips, avg_speed_mph, avg_speed_mph - (SELECT avg(speed) FROM s) AS diff_from_overall FROM seg"""

TRIP_HOT_ZONE_SUMMARY_SQL = f"""
SELECT pulocationid, count(*) AS n_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare,
       count(*) / sum(count(*)) OVER () AS trip_share
FROM {VALID_TRIPS_SQL} GROUP BY pulocationid"""

TRIP_DAILY_RUNNING_TOTAL_SQL = f"""
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips FROM {VALID_TRIPS_SQL} GROUP BY 1)
SELECT pickup_date, n_trips, CAST(sum(n_trips) OVER (ORDER BY pickup_date) AS BIGINT) AS cum_trips,
       sum(n_trips) OVER (ORDER BY pickup_date) / sum(n_trips) OVER () AS cum_share
FROM d"""

TRIP_DISTANCE_FARE_GRID_SQL = f"""
SELECT CAST(least(floor(trip_distance), 30) AS INT) AS dist_bin, CAST(least(floor(fare_amount / 5), 40) AS INT) AS fare_bin,
       count(*) AS n FROM {VALID_TRIPS_SQL} GROUP BY 1, 2"""
