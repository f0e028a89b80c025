"""Lead scoring: column screening, profiles, outlier trims and a logistic conversion model.

'Select' in a lead form means 'not chosen' and is read as missing.  The
model uses the columns the screen keeps: Yes/No flags become 1/0,
categories are one-hot encoded, numeric columns are standardised with
training statistics, and the weakest features are eliminated one by one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from caselab.functions.text import map_values
from caselab.operators.clean import trim_iqr
from caselab.operators.evaluate import binary_metrics, cutoff_sweep, optimal_cutoff, roc_auc, roc_auc_from_curve, roc_curve
from caselab.operators.features import fit_standard_scaler, train_test_split
from caselab.operators.models import fit_selected, logit, positive_probability, save_model
from caselab.operators.profile import describe_categorical
from caselab.session import fitted, output_path
from caselab.sources.files import nulls_from_tokens
from caselab.sources.tables import read_table

NOT_CHOSEN = "Select"
LABEL = "converted"
IDENTIFIERS = ["prospect_id", "lead_number"]
ALWAYS_KEPT = [LABEL, *IDENTIFIERS]
MAX_MISSING_SHARE = 0.30
MAX_TOP_SHARE = 0.99
CUTOFF = 0.52
SWEEP_CUTOFFS = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.51, 0.52, 0.53]
NUMERIC_TRIM = ["totalvisits", "total_time_spent_on_website", "page_views_per_visit"]
FACTORS = ["do_not_email", "lead_origin", "lead_source", "last_activity", "current_occupation"]
N_FEATURES = 15
SEED = 42
YES_NO = {"Yes": 1, "No": 0}


def leads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "leads")


def lead_categorical_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL count, distinct values, most frequent value and its count for every text column."""
    return describe_categorical(leads(spark, base_dir))


def column_screen(df: DataFrame) -> DataFrame:
    """Missing share ('Select' counts as missing), distinct count, top share and keep decision per column."""
    cols = df.columns
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (
                            F.when(F.col(c) != NOT_CHOSEN, F.col(c))
                            if isinstance(df.schema[c].dataType, StringType)
                            else F.col(c).cast("string")
                        ).alias("value"),
                    )
                    for c in cols
                ]
            )
        )
    )
    # Every column has a row, also in a table without rows, where nothing counts as missing.
    names = F.explode(F.array(*map(F.lit, cols))).alias("column_name")
    total = df.agg(F.count("*").alias("n_rows")).select("n_rows", names)
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    per = counts.groupBy("column_name").agg(
        F.sum("freq").alias("n_present"), F.count(F.lit(1)).alias("n_distinct"), F.max("freq").alias("top_freq")
    )
    out = total.join(per, "column_name", "left").select(
        "column_name",
        F.coalesce(F.try_divide(F.col("n_rows") - F.coalesce("n_present", F.lit(0)), "n_rows"), F.lit(0.0)).alias("missing_share"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.try_divide(F.col("top_freq").cast("double"), F.col("n_present")).alias("top_share"),
    )
    drop = (
        (F.col("missing_share") > MAX_MISSING_SHARE)
        | (F.col("n_distinct") <= 1)
        | (F.coalesce(F.col("top_share"), F.lit(0.0)) >= MAX_TOP_SHARE)
    )
    return out.withColumn("kept", F.col("column_name").isin(*ALWAYS_KEPT) | ~drop)


def lead_column_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep decision for each lead column."""
    return column_screen(leads(spark, base_dir))


def lead_outlier_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leads surviving inclusive 1.5 IQR fences on visits, time on site and page views, in that order."""
    d = leads(spark, base_dir).na.drop(subset=NUMERIC_TRIM)
    return trim_iqr(d, NUMERIC_TRIM, 1.5).select("prospect_id", *NUMERIC_TRIM)


def lead_features(raw: DataFrame, numeric, flags, categories) -> DataFrame:
    """Model inputs of any leads: 'Select' as NULL, flags as 0/1, rows that miss a number left out."""
    chosen = nulls_from_tokens(raw, (NOT_CHOSEN,))
    yes = {c: F.coalesce(map_values(c, YES_NO).cast("double"), F.lit(0.0)) for c in flags}
    return chosen.withColumns(yes).na.drop(subset=list(numeric)).select(*IDENTIFIERS, LABEL, *numeric, *flags, *categories)


def _kinds(raw: DataFrame):
    """The screen's kept columns: numbers, Yes/No flags and categories."""
    kept = {r.column_name for r in column_screen(raw).where("kept").collect()} - set(ALWAYS_KEPT)
    numeric = [f.name for f in raw.schema if f.name in kept and isinstance(f.dataType, NumericType)]
    text = [f.name for f in raw.schema if f.name in kept and isinstance(f.dataType, StringType)]
    other = raw.agg(*[F.count_if(~F.col(c).isin(*YES_NO, NOT_CHOSEN)).alias(c) for c in text]).first()
    flags = [c for c in text if not other[c]]
    return numeric, flags, [c for c in text if c not in flags]


def fit_lead_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> dict:
    """Split, encode, scale, select features and fit the conversion model.

    The whole pipeline is saved below ``path``; with ``lead_features`` it scores new leads.
    """

    def build():
        raw = leads(spark, base_dir)
        numeric, flags, categories = _kinds(raw)
        split = train_test_split(lead_features(raw, numeric, flags, categories), "prospect_id", 0.7, SEED)
        estimator = LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=200)
        scaler = StandardScaler(withMean=True, withStd=True)
        model = fit_selected(split.where(F.col("split") == "train"), [*numeric, *flags], categories, LABEL, N_FEATURES, scaler, estimator)
        path = output_path(spark, "lead_conversion_model")
        save_model(model, f"{path}/model")
        scored = model.transform(split).select(*IDENTIFIERS, "split", F.col(LABEL).cast("int").alias(LABEL), positive_probability().alias("p"))
        return {"scored": scored.cache(), "path": path, "inputs": (numeric, flags, categories), "model": model}

    fit = fitted(leads(spark, base_dir), "lead model", build)
    if out_dir:
        fit = fit | {"path": output_path(spark, "lead_conversion_model", out_dir)}
        save_model(fit["model"], f"{fit['path']}/model")
    return fit


def lead_source_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leads and conversion rate per source, whatever the case of its name."""
    named = leads(spark, base_dir).select(F.lower("lead_source").alias("lead_source"), LABEL)
    counts = named.where(F.col("lead_source") != NOT_CHOSEN.lower()).groupBy("lead_source").agg(
        F.count("*").alias("n_leads"), F.count_if(F.col(LABEL) == 1).alias("n_converted")
    )
    return counts.withColumn("conversion_rate", F.col("n_converted") / F.col("n_leads"))


def _factor_inputs(df: DataFrame) -> DataFrame:
    """Leads for the odds of conversion: text in lower case, 'select' as NULL, incomplete leads left out."""
    chosen = df.select(LABEL, *NUMERIC_TRIM, *[F.nullif(F.lower(c), F.lit(NOT_CHOSEN.lower())).alias(c) for c in FACTORS])
    complete = chosen.na.drop(subset=[LABEL, *NUMERIC_TRIM, "lead_source", "last_activity"])
    return complete.fillna("other", ["current_occupation"])


def _factor_levels(df: DataFrame) -> dict[str, list[str]]:
    """Levels with both outcomes, but for each column's most frequent one (ties: alphabetically first)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("level")) for c in FACTORS])
    long = df.select(LABEL, F.inline(pairs)).where("level IS NOT NULL")
    counts = long.groupBy("factor", "level").agg(F.count("*").alias("n"), F.sum(LABEL).alias("n_converted")).collect()
    levels = {}
    for c in FACTORS:
        found = sorted((r for r in counts if r.factor == c), key=lambda r: (-r.n, r.level))
        levels[c] = sorted(r.level for r in found[1:] if 0 < r.n_converted < r.n)
    return {c: names for c, names in levels.items() if names}


def lead_conversion_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How lead attributes move the log-odds of conversion, with standard errors and significance."""
    used = _factor_inputs(leads(spark, base_dir)).cache()
    levels = _factor_levels(used)
    scaled = fit_standard_scaler(used, NUMERIC_TRIM).transform(used, NUMERIC_TRIM)
    flags = [f"{c}_levels" for c in levels]
    stages = [StringIndexerModel.from_labels(names, c, f"{c}_index", handleInvalid="keep") for c, names in levels.items()]
    if levels:
        stages.append(OneHotEncoder(inputCols=[f"{c}_index" for c in levels], outputCols=flags))
    stages.append(VectorAssembler(inputCols=[*NUMERIC_TRIM, *flags], outputCol="features"))
    encoded = Pipeline(stages=stages).fit(scaled).transform(scaled)
    fit = logit(encoded, [*NUMERIC_TRIM, *[f"{c}={level}" for c, names in levels.items() for level in names]], LABEL)
    used.unpersist()
    rows = [(term, b, se, z, round(p, 3), fit.n, fit.deviance) for term, (b, se, z, p) in fit.terms.items()]
    schema = "term string, coefficient double, std_error double, z_value double, p_value double, n_leads bigint, deviance double"
    return spark.createDataFrame(rows, schema)


def lead_conversion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test quality of the conversion model at cutoff 0.52."""
    scored = fit_lead_model(spark, base_dir)["scored"]
    pred = scored.withColumn("pred", (F.col("p") > CUTOFF).cast("int"))
    m = binary_metrics(pred, LABEL, "pred", by="split").collect()
    rows = []
    for r in sorted(m, key=lambda r: r["split"] != "train"):
        auc = roc_auc(scored.where(F.col("split") == r["split"]), LABEL, "p")
        rows.append((r["split"], r["n_rows"], r["accuracy"], r["sensitivity"], r["specificity"], r["precision"], auc))
    return spark.createDataFrame(
        rows, "split string, n_rows bigint, accuracy double, sensitivity double, specificity double, precision double, auc double"
    )


def _train_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_lead_model(spark, base_dir)["scored"].where(F.col("split") == "train")


def lead_cutoff_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and rates of the training leads at each cutoff."""
    return cutoff_sweep(_train_scores(spark, base_dir), LABEL, "p", SWEEP_CUTOFFS)


def lead_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC and precision points of the training leads, the AUC, and the best cutoff by TPR - FPR."""
    curve = roc_curve(_train_scores(spark, base_dir), LABEL, "p").cache()
    auc = roc_auc_from_curve(curve)
    best = optimal_cutoff(curve)
    return curve.select(
        "threshold",
        "tpr",
        "fpr",
        "precision",
        F.lit(auc).cast("double").alias("auc"),
        F.coalesce(F.col("threshold") == F.lit(best), F.lit(False)).alias("is_best"),
    )


def lead_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every modelled lead scored 0-100 and flagged at cutoff 0.52; written as a table."""
    scored = fit_lead_model(spark, base_dir)["scored"].select(
        "prospect_id",
        "lead_number",
        "split",
        LABEL,
        (F.col("p") * 100.0).alias("lead_score"),
        (F.col("p") > CUTOFF).cast("int").alias("predicted"),
    )
    path = output_path(spark, "lead_scores", out_dir)
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``leads``.

# Columns of the leads table with their Spark SQL types, in file order.
LEAD_COLUMNS = [
    ("prospect_id", "string"),
    ("lead_number", "bigint"),
    ("lead_origin", "string"),
    ("lead_source", "string"),
    ("do_not_email", "string"),
    ("do_not_call", "string"),
    ("converted", "int"),
    ("totalvisits", "double"),
    ("total_time_spent_on_website", "double"),
    ("page_views_per_visit", "double"),
    ("last_activity", "string"),
    ("country", "string"),
    ("specialization", "string"),
    ("how_did_you_hear", "string"),
    ("current_occupation", "string"),
    ("course_choice_reason", "string"),
    ("search", "string"),
    ("magazine", "string"),
    ("newspaper_article", "string"),
    ("digital_advertisement", "string"),
    ("through_recommendations", "string"),
    ("receive_course_updates", "string"),
    ("tags", "string"),
    ("lead_quality", "string"),
    ("lead_profile", "string"),
    ("city", "string"),
    ("activity_index", "string"),
    ("free_copy_of_interview_guide", "string"),
    ("last_notable_activity", "string"),
]

LEAD_CATEGORICAL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, count(DISTINCT {c}) AS n_distinct,
       (SELECT {c} FROM leads WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top_value,
       (SELECT count(*) FROM leads WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top_freq
FROM leads"""
    for c, t in LEAD_COLUMNS
    if t == "string"
)


def _present(c: str, t: str) -> str:
    return f"CASE WHEN {c} <> 'Select' THEN {c} END" if t == "string" else f"CAST({c} AS VARCHAR)"


LEAD_COLUMN_SCREEN_SQL = "SELECT column_name, missing_share, n_distinct, top_share, " + (
    "column_name IN ('converted', 'prospect_id', 'lead_number') OR NOT (missing_share > 0.30 OR n_distinct <= 1 "
    "OR coalesce(top_share, 0) >= 0.99) AS kept FROM ("
) + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (count(*) - count({_present(c, t)})) / count(*) AS missing_share,
       count(DISTINCT {_present(c, t)}) AS n_distinct,
       (SELECT count(*) FROM leads WHERE {_present(c, t)} IS NOT NULL GROUP BY {_present(c, t)} ORDER BY 1 DESC LIMIT 1)
         / nullif(count({_present(c, t)}), 0) AS top_share
FROM leads"""
    for c, t in LEAD_COLUMNS
) + ")"

LEAD_SOURCE_CONVERSION_SQL = """
SELECT lower(lead_source) AS lead_source, count(*) AS n_leads, count(*) FILTER (WHERE converted = 1) AS n_converted,
       count(*) FILTER (WHERE converted = 1) / count(*) AS conversion_rate
FROM leads WHERE lower(lead_source) <> 'select' GROUP BY ALL"""

LEAD_OUTLIER_TRIM_SQL = """
WITH s0 AS (SELECT * FROM leads WHERE totalvisits IS NOT NULL AND total_time_spent_on_website IS NOT NULL
                                   AND page_views_per_visit IS NOT NULL),
q1 AS (SELECT quantile_cont(totalvisits, 0.25) AS a, quantile_cont(totalvisits, 0.75) AS b FROM s0),
s1 AS (SELECT s0.* FROM s0, q1 WHERE totalvisits BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)),
q2 AS (SELECT quantile_cont(total_time_spent_on_website, 0.25) AS a, quantile_cont(total_time_spent_on_website, 0.75) AS b FROM s1),
s2 AS (SELECT s1.* FROM s1, q2 WHERE total_time_spent_on_website BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)),
q3 AS (SELECT quantile_cont(page_views_per_visit, 0.25) AS a, quantile_cont(page_views_per_visit, 0.75) AS b FROM s2),
s3 AS (SELECT s2.* FROM s2, q3 WHERE page_views_per_visit BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a))
SELECT prospect_id, totalvisits, total_time_spent_on_website, page_views_per_visit FROM s3"""
