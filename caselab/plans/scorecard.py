"""Application scorecard: points for what is known of a loan when it is granted.

Every attribute is cut into few values or ranges.  A value's weight of evidence
says how its odds of default differ from all loans'; a logistic fit over these
weights settles how much each attribute adds to the others.  Both together give
the points, and a loan's score is their sum.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselab.operators.features import train_test_split
from caselab.operators.quantiles import quantiles
from caselab.plans.loans import CHARGED_OFF, FULLY_PAID, clean_loans, loans
from caselab.session import output_path

NUMBERS = [
    "loan_amnt", "term_months", "int_rate_pct", "installment", "emp_years", "annual_inc", "dti", "revol_bal", "revol_util_pct",
    "pub_rec_bankruptcies", "credit_years",
]
CATEGORIES = ["grade", "home_ownership", "verification_status", "purpose", "addr_state"]
RANGES = 8
SEED = 42

#: Highest default probabilities, in percent, that a lender may choose to approve.
CUTOFFS = range(5, 101, 5)

#: Loans of either outcome that each value is given on top, so that rare values stay near the average.
SMOOTHING = 20.0

_CARD = "attribute string, value string, n_loans bigint, n_charged_off bigint, points double"


def banded(df: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Each attribute as text: a category's value, or the number of the range that a number falls into; ``none`` for NULL."""

    def band(name: str) -> Column:
        above = [(F.col(name) > edge).cast("int") for edge in edges[name]]
        return F.coalesce(sum(above, F.lit(0) + F.when(F.col(name).isNotNull(), 0)).cast("string"), F.lit("none")).alias(name)

    return df.select("id", "split", "charged_off", *map(band, NUMBERS), *[F.coalesce(c, F.lit("none")).alias(c) for c in CATEGORIES])


def split_loans(df: DataFrame) -> DataFrame:
    """Decided loans as ``train`` or ``test`` with their outcome, all others as ``open`` without one."""
    outcome = F.when(F.col("loan_status") == CHARGED_OFF, 1).when(F.col("loan_status") == FULLY_PAID, 0)
    known = df.withColumns({"credit_years": F.months_between("issue_date", "earliest_cr_line") / 12, "charged_off": outcome})
    return train_test_split(known, "id", 0.7, SEED).withColumn("split", F.when(F.col("charged_off").isNull(), "open").otherwise(F.col("split")))


def fit_scorecard(loans: DataFrame) -> tuple[DataFrame, dict[str, list[float]]]:
    """Points per attribute and value from the ``train`` part of ``split_loans``, and the edges of the numbers' ranges.

    The attribute ``base`` holds the points that every loan starts with.
    """
    train = loans.filter("split = 'train'")
    shares = [k / RANGES for k in range(1, RANGES)]
    edges = {c: sorted({v for v in values if v is not None}) for _, c, values in quantiles(train, NUMBERS, shares)}
    bands = banded(train, edges)
    attributes = [*NUMBERS, *CATEGORIES]
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in attributes]))
    counts = bands.select("charged_off", pairs).groupBy("attribute", "value").agg(F.count("*").alias("n"), F.sum("charged_off").alias("bad"))
    counts = counts.collect()  # the values of a few categories, and RANGES + 1 for each number
    total = sum(r.n for r in counts if r.attribute == "grade")
    bad = sum(r.bad for r in counts if r.attribute == "grade")
    if not 0 < bad < total:
        base = math.log((total - bad + 0.5) / (bad + 0.5))
        return loans.sparkSession.createDataFrame([("base", None, total, bad, base)], _CARD), edges

    share = bad / total
    evidence = {
        (r.attribute, r.value): math.log((r.bad + SMOOTHING * share) / (r.n - r.bad + SMOOTHING * (1 - share)) * (1 - share) / share) for r in counts
    }
    weights = F.array(*[_points(c, evidence) for c in attributes])
    fit = LogisticRegression(labelCol="charged_off", regParam=0.001).fit(bands.select("charged_off", array_to_vector(weights).alias("features")))
    slope = dict(zip(attributes, fit.coefficients.toArray().tolist(), strict=True))
    rows = [(r.attribute, r.value, r.n, r.bad, -slope[r.attribute] * evidence[r.attribute, r.value]) for r in counts]
    return loans.sparkSession.createDataFrame([("base", None, total, bad, -float(fit.intercept)), *rows], _CARD), edges


def _points(attribute: str, points: dict[tuple[str, str], float]) -> Column:
    """Points of an attribute's value; a value that was not seen says nothing and earns 0."""
    known = [F.lit(x) for (a, value), p in sorted(points.items(), key=lambda i: str(i[0])) if a == attribute for x in (value, p)]
    return F.coalesce(F.create_map(*known)[F.col(attribute)], F.lit(0.0)) if known else F.lit(0.0)


def score_loans(loans: DataFrame, card: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """``score`` (the sum of a loan's points; more is safer) and ``default_probability`` of any loans."""
    points = {(r.attribute, r.value): r.points for r in card.collect()}
    score = sum((_points(c, points) for c in [*NUMBERS, *CATEGORIES]), F.lit(points["base", None]))
    scored = banded(loans, edges).withColumn("score", score)
    return scored.select("id", "split", "charged_off", "score", (1 / (1 + F.exp("score"))).alias("default_probability"))


def loan_application_scorecard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score of every loan, open ones included; the scorecard itself is written as a table."""
    held = split_loans(clean_loans(loans(spark, base_dir)))
    card, edges = fit_scorecard(held)
    path = output_path(spark, "loan_application_scorecard", out_dir)
    card.write.mode("overwrite").parquet(path)
    return score_loans(held, spark.read.parquet(path), edges)


def approval_cutoffs(scored: DataFrame) -> DataFrame:
    """Approved loans and credit lost at each of ``CUTOFFS``, from loans with default_probability, charged_off and loan_amnt.

    Each loan counts once, at the lowest cutoff that approves it; totals then run
    over the cutoffs.
    """
    risk = F.array(100 * F.col("default_probability"))  # as an element, it is worked out once for all cutoffs
    refused = F.transform(risk, lambda r: sum((r > c).cast("int") for c in CUTOFFS))[0]
    lost = F.col("charged_off") == 1
    steps = scored.groupBy((CUTOFFS.start + CUTOFFS.step * refused).alias("cutoff_pct")).agg(
        F.count("*").alias("n"),
        F.count_if(lost).alias("bad"),
        F.sum(F.col("loan_amnt").cast("double")).alias("amount"),
        F.sum(F.when(lost, F.col("loan_amnt").cast("double"))).alias("bad_amount"),
    )
    cutoffs = scored.sparkSession.range(CUTOFFS.start, CUTOFFS.stop, CUTOFFS.step).select(F.col("id").cast("int").alias("cutoff_pct"))
    filled = cutoffs.join(steps, "cutoff_pct", "left").na.fill(0)
    so_far = Window.orderBy("cutoff_pct")  # one row for each cutoff
    total = {c: F.sum(c).over(so_far) for c in ("n", "bad", "amount", "bad_amount")}
    return filled.select(
        "cutoff_pct",
        total["n"].alias("n_approved"),
        F.try_divide(total["n"], F.sum("n").over(Window.partitionBy())).alias("approval_rate"),
        total["bad"].alias("n_charged_off"),
        F.try_divide(total["bad"], total["n"]).alias("default_rate"),
        total["amount"].alias("approved_amount"),
        total["bad_amount"].alias("charged_off_amount"),
    )


def loan_approval_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each cutoff of the application scorecard approves and loses among the loans that it wasn't fitted on."""
    amounts = clean_loans(loans(spark, base_dir)).select("id", "loan_amnt").dropDuplicates(["id"])
    scored = loan_application_scorecard(spark, base_dir).where("split = 'test'")
    return approval_cutoffs(scored.join(amounts, "id"))
