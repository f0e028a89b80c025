"""Telecom churn: high-value subscribers, churn labels, tenure bands, correlations, PCA and models.

Churn is not stored: a subscriber churns when all month-9 usage is zero.
Models never see month-9 columns.  Correlation and PCA need only the
d x d correlation matrix, computed in one distributed pass.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from caselab.functions.bands import inactivity_label, stat_bands
from caselab.operators.clean import constant_columns, keep_top_quantile, percentiles
from caselab.operators.evaluate import binary_metrics, roc_auc
from caselab.operators.features import class_weights, fit_pca, fit_standard_scaler, train_test_split, variance_table
from caselab.operators.profile import null_profile
from caselab.operators.models import (
    assemble,
    decision_tree_grid,
    feature_importance,
    logistic,
    positive_probability,
    random_forest_grid,
    tuned,
    with_folds,
)
from caselab.operators.stats import correlation_dense, top_correlations
from caselab.session import fitted
from caselab.sources.tables import read_table

CHURN_MONTH = 9
CHURN_USAGE = ["total_ic_mou_9", "total_og_mou_9", "vol_2g_mb_9", "vol_3g_mb_9"]
RECHARGE_PARTS = ["total_rech_amt_6", "total_rech_amt_7", "total_rech_data_6", "av_rech_amt_data_6", "total_rech_data_7", "av_rech_amt_data_7"]
ID_COLUMNS = ["mobile_number", "circle_id"]
HIGH_VALUE_QUANTILE = 0.7
SEED = 42


def subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscribers")


def _z(c: str):
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def label_high_value(df: DataFrame) -> DataFrame:
    """Subscribers at or above the rounded 0.7 quantile of good-month recharge, with churn labels."""
    good = (
        _z("total_rech_amt_6")
        + _z("total_rech_amt_7")
        + _z("total_rech_data_6") * _z("av_rech_amt_data_6")
        + _z("total_rech_data_7") * _z("av_rech_amt_data_7")
    ) / 2
    scored = df.withColumn("avg_rech_good", good)
    kept, threshold = keep_top_quantile(scored, "avg_rech_good", HIGH_VALUE_QUANTILE)
    return kept.withColumns({"threshold": F.lit(threshold).cast("double"), "churn": inactivity_label(CHURN_USAGE)})


def subscriber_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing count (NULL or NaN) and percentage of every subscriber column."""
    return null_profile(subscribers(spark, base_dir))


def high_value_churn_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-value subscribers with their good-month recharge, the threshold and the churn label."""
    return label_high_value(subscribers(spark, base_dir)).select("mobile_number", "avg_rech_good", "threshold", "churn")


def churn_by_tenure_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate per tenure band cut at the quartiles and mean of days on network."""
    hv = label_high_value(subscribers(spark, base_dir))
    q1, q3 = percentiles(hv, "aon", [0.25, 0.75])
    mean = hv.agg(F.avg("aon")).first()[0]
    band = stat_bands("aon", q1, mean, q3)
    return (
        hv.withColumn("tenure_band", band)
        .groupBy("tenure_band")
        .agg(F.count(F.lit(1)).alias("n_subscribers"), F.sum("churn").cast("bigint").alias("n_churn"))
        .withColumn("churn_rate", F.col("n_churn") / F.col("n_subscribers"))
    )


def usage_attributes(df: DataFrame) -> list:
    """Numeric columns except identifiers and churn-month columns."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in ID_COLUMNS and not f.name.endswith(f"_{CHURN_MONTH}")
    ]


def _high_value_usage(spark: SparkSession, base_dir: str):
    hv = label_high_value(subscribers(spark, base_dir))
    attrs = [c for c in usage_attributes(subscribers(spark, base_dir))]
    filled = hv.select("mobile_number", "churn", *[_z(c).alias(c) for c in attrs])
    const = set(constant_columns(filled.select(*attrs)))
    return filled, [c for c in attrs if c not in const]


def churn_top_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most strongly correlated pairs of non-constant usage attributes."""
    filled, attrs = _high_value_usage(spark, base_dir)
    corr = correlation_dense(filled, attrs)
    return top_correlations(spark, corr, attrs, 10)


def churn_pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explained and cumulative variance of principal components of the standardised attributes."""
    filled, attrs = _high_value_usage(spark, base_dir)
    axes = fit_pca(filled, attrs)
    rows = variance_table(spark, axes.explained_ratio(), 0.9)
    return spark.createDataFrame(rows, "component int, explained_ratio double, cumulative_ratio double, reaches_90 boolean")


def _model_inputs(spark: SparkSession, base_dir: str):
    filled, attrs = _high_value_usage(spark, base_dir)
    split = train_test_split(filled, "mobile_number", 0.7, SEED)
    train = split.where(F.col("split") == "train")
    scaler = fit_standard_scaler(train, attrs)
    scaled = assemble(scaler.transform(split, attrs), attrs)
    scaled = scaled.select("mobile_number", "split", "churn", "features")
    train = with_folds(class_weights(scaled.where(F.col("split") == "train"), "churn"), "mobile_number", 5)
    test = scaled.where(F.col("split") == "test")
    return train.cache(), test.cache(), attrs


def fit_churn_logistic(spark: SparkSession, base_dir: str) -> dict:
    """Balanced logistic regression on the training subscribers, with both parts of the split."""

    def build():
        train, test, attrs = _model_inputs(spark, base_dir)
        return {"model": logistic(train, "churn", weight="weight", reg=0.001), "train": train, "test": test, "attrs": attrs}

    return fitted(subscribers(spark, base_dir), "churn logistic", build)


def fit_churn_models(spark: SparkSession, base_dir: str) -> dict:
    """The logistic regression, and a tree and a forest tuned by 5-fold CV on recall."""

    def build():
        first = fit_churn_logistic(spark, base_dir)
        train, test, attrs = first["train"], first["test"], first["attrs"]
        grids = {"tree": decision_tree_grid("churn", "weight"), "forest": random_forest_grid("churn", "weight")}
        with ThreadPoolExecutor(max_workers=2) as pool:  # both are many small jobs, which leave room for each other
            tuning = {name: pool.submit(tuned, *grid, train, "recallByLabel", metric_label=1) for name, grid in grids.items()}
            models = {"logistic": first["model"]} | {name: t.result().bestModel for name, t in tuning.items()}
        return {"models": models, "test": test, "attrs": attrs}

    return fitted(read_table(spark, base_dir, "subscribers"), "churn models", build)


def churn_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy, sensitivity, specificity and AUC of the three churn models."""
    fit = fit_churn_models(spark, base_dir)
    rows = []
    for name in ["logistic", "tree", "forest"]:
        scored = fit["models"][name].transform(fit["test"]).withColumn("p1", positive_probability())
        m = binary_metrics(scored.withColumn("pred", F.col("prediction").cast("int")), "churn", "pred").first()
        rows.append((name, m["accuracy"], m["sensitivity"], m["specificity"], roc_auc(scored, "churn", "p1")))
    return spark.createDataFrame(rows, "model string, accuracy double, sensitivity double, specificity double, auc double")


def churn_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn probability of every high-value subscriber by the logistic model, flagged above 0.5."""
    fit = fit_churn_logistic(spark, base_dir)
    columns = ["mobile_number", "split", "churn", "features"]
    scored = fit["model"].transform(fit["train"].select(columns).union(fit["test"].select(columns)))
    probability = positive_probability()
    return scored.select(
        "mobile_number",
        "split",
        F.col("churn").cast("int").alias("churn"),
        probability.alias("churn_probability"),
        (probability > 0.5).cast("int").alias("predicted_churn"),
    )


def churn_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten attributes with the largest impurity importance in the churn forest."""
    fit = fit_churn_models(spark, base_dir)
    ranked = feature_importance(fit["models"]["forest"], fit["attrs"])[:10]
    rows = [(i + 1, n, v) for i, (n, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``subscribers``.

_GOOD_SQL = (
    "(coalesce(total_rech_amt_6, 0) + coalesce(total_rech_amt_7, 0) "
    "+ coalesce(total_rech_data_6, 0) * coalesce(av_rech_amt_data_6, 0) "
    "+ coalesce(total_rech_data_7, 0) * coalesce(av_rech_amt_data_7, 0)) / 2"
)

HIGH_VALUE_CHURN_LABELS_SQL = f"""
WITH g AS (SELECT *, {_GOOD_SQL} AS avg_rech_good FROM subscribers),
t AS (SELECT CAST(round_even(quantile_cont(avg_rech_good, 0.7), 0) AS DOUBLE) AS threshold FROM g)
SELECT mobile_number, avg_rech_good, threshold,
       CASE WHEN coalesce(total_ic_mou_9, 0) = 0 AND coalesce(total_og_mou_9, 0) = 0
             AND coalesce(vol_2g_mb_9, 0) = 0 AND coalesce(vol_3g_mb_9, 0) = 0 THEN 1 ELSE 0 END AS churn
FROM g, t WHERE avg_rech_good >= threshold"""

CHURN_BY_TENURE_BAND_SQL = f"""
WITH h AS (SELECT s.aon, l.churn FROM ({HIGH_VALUE_CHURN_LABELS_SQL}) l JOIN subscribers s USING (mobile_number)),
q AS (SELECT quantile_cont(aon, 0.25) AS q1, quantile_cont(aon, 0.75) AS q3, avg(aon) AS m FROM h),
b AS (SELECT CASE WHEN aon >= q3 THEN 'top' WHEN aon >= m THEN 'above_mean' WHEN aon >= q1 THEN 'below_mean'
                  ELSE 'bottom' END AS tenure_band, churn FROM h, q)
SELECT tenure_band, count(*) AS n_subscribers, CAST(sum(churn) AS BIGINT) AS n_churn, sum(churn) / count(*) AS churn_rate
FROM b GROUP BY 1"""

# Month-level usage metrics of the subscriber table, in file order within a month.
MONTHLY_METRICS = [
    ("arpu", "double"),
    ("onnet_mou", "double"),
    ("offnet_mou", "double"),
    ("loc_og_t2c_mou", "double"),
    ("std_og_t2c_mou", "double"),
    ("total_og_mou", "double"),
    ("total_ic_mou", "double"),
    ("total_rech_num", "int"),
    ("total_rech_amt", "double"),
    ("max_rech_amt", "double"),
    ("total_rech_data", "double"),
    ("av_rech_amt_data", "double"),
    ("vol_2g_mb", "double"),
    ("vol_3g_mb", "double"),
    ("night_pck_user", "double"),
]
SUBSCRIBER_COLUMNS = (
    [("mobile_number", "bigint"), ("circle_id", "int")]
    + [(f"last_date_of_month_{m}", "string") for m in (6, 7, 8, 9)]
    + [("aon", "int")]
    + [(f"{name}_{m}", t) for m in (6, 7, 8, 9) for name, t in MONTHLY_METRICS]
)

SUBSCRIBER_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "")
    + f") AS n_missing, 100.0 * count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "")
    + ") / count(*) AS pct_missing FROM subscribers"
    for c, t in SUBSCRIBER_COLUMNS
)
