"""Model evaluation over any table of labels, predictions and scores.

Every metric is an aggregate: confusion counts are ``count_if``s, ROC
points come from per-score counts with running totals ordered by score
(bucketed by value range, never one global window), and the area under
the curve is a sum over those points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselab.operators.windows import running_total


def apply_cutoff(prob, cutoff: float) -> Column:
    """1 when the probability is strictly above ``cutoff``, else 0."""
    p = F.col(prob) if isinstance(prob, str) else prob
    return (p > F.lit(cutoff)).cast("int")


def _counts(label: Column, pred: Column):
    return {
        "tp": F.count_if((label == 1) & (pred == 1)),
        "fp": F.count_if((label == 0) & (pred == 1)),
        "tn": F.count_if((label == 0) & (pred == 0)),
        "fn": F.count_if((label == 1) & (pred == 0)),
    }


def _ratios(prefix: str = "") -> dict:
    tp, fp, tn, fn = (F.col(prefix + x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    return {
        "accuracy": F.try_divide((tp + tn).cast("double"), n),
        "sensitivity": F.try_divide(tp.cast("double"), tp + fn),
        "specificity": F.try_divide(tn.cast("double"), tn + fp),
        "precision": F.try_divide(tp.cast("double"), tp + fp),
        "npv": F.try_divide(tn.cast("double"), tn + fn),
        "fpr": F.try_divide(fp.cast("double"), fp + tn),
    }


def binary_metrics(df: DataFrame, label: str, prediction: str, by=None) -> DataFrame:
    """Confusion counts and accuracy, sensitivity, specificity, precision, NPV and FPR (NULL when undefined)."""
    c = _counts(F.col(label), F.col(prediction))
    base = df.groupBy(*([by] if isinstance(by, str) else (by or []))).agg(
        F.count(F.lit(1)).alias("n_rows"), *[v.alias(k) for k, v in c.items()]
    )
    return base.withColumns(_ratios())


def cutoff_sweep(df: DataFrame, label: str, prob: str, cutoffs) -> DataFrame:
    """Counts and rates at each cutoff (predicted 1 when prob > cutoff), all cutoffs in one scan."""
    y, p = F.col(label), F.col(prob)
    aggs = []
    for i, c in enumerate(cutoffs):
        pred = (p > F.lit(float(c))).cast("int")
        aggs += [v.alias(f"{k}{i}") for k, v in _counts(y, pred).items()]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(float(c)).alias("cutoff"),
            *[F.col(f"{k}{i}").alias(k) for k in ("tp", "fp", "tn", "fn")],
        )
        for i, c in enumerate(cutoffs)
    ]
    long = row.select(F.inline(F.array(*structs)))
    r = _ratios()
    return long.withColumns({k: r[k] for k in ("accuracy", "sensitivity", "specificity", "precision")})


def confusion_matrix(df: DataFrame, actual: str, predicted: str, labels) -> DataFrame:
    """Counts for every (actual, predicted) pair of ``labels``, zero cells included."""
    spark = df.sparkSession
    lv = [int(x) for x in labels]
    grid = spark.createDataFrame([(a, p) for a in lv for p in lv], "actual int, predicted int")
    counts = df.groupBy(F.col(actual).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return grid.join(counts, ["actual", "predicted"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


def classification_report(cm: DataFrame) -> DataFrame:
    """Per actual class: precision, recall, F1 and support from a confusion table (undefined ratios are 0)."""
    support = cm.groupBy("actual").agg(F.sum("n").alias("support"))
    predicted = cm.groupBy(F.col("predicted").alias("actual")).agg(F.sum("n").alias("n_pred"))
    diag = cm.where(F.col("actual") == F.col("predicted")).select("actual", F.col("n").alias("tp"))
    rep = support.join(predicted, "actual").join(diag, "actual")
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    rep = rep.withColumns({"precision": precision, "recall": recall})
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    return rep.withColumn("f1", f1).select("actual", "precision", "recall", "f1", F.col("support").cast("bigint"))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC and precision-recall points at every distinct score (predicted 1 when score >= threshold).

    Returns ``threshold, tp, fp, tpr, fpr, precision, pos, neg`` with a first
    row at the origin (threshold NULL), and the class totals as columns
    ``n_pos`` and ``n_neg``.
    """
    y = F.col(label)
    per = df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = int(totals["P"] or 0), int(totals["N"] or 0)
    cum = running_total(per, "threshold", ["pos", "neg"], ascending=False).withColumnsRenamed(
        {"pos_cum": "tp", "neg_cum": "fp"}
    )
    spark = df.sparkSession
    origin = spark.createDataFrame([(None, 0, 0, 0, 0)], "threshold double, pos bigint, neg bigint, tp bigint, fp bigint")
    pts = cum.select("threshold", "pos", "neg", "tp", "fp").unionByName(origin)
    return pts.withColumns(
        {
            "tpr": F.try_divide(F.col("tp").cast("double"), F.lit(P)),
            "fpr": F.try_divide(F.col("fp").cast("double"), F.lit(N)),
            "precision": F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")),
            "n_pos": F.lit(P).cast("bigint"),
            "n_neg": F.lit(N).cast("bigint"),
        }
    )


def roc_auc_from_curve(curve: DataFrame) -> float | None:
    """Trapezoid area under the ROC points; tied scores count half."""
    row = curve.where(F.col("threshold").isNotNull()).agg(
        F.sum(F.col("neg") * ((F.col("tp") - F.col("pos")) + F.col("pos") / 2.0)).alias("a"),
        F.first("n_pos").alias("P"),
        F.first("n_neg").alias("N"),
    ).first()
    if not row["P"] or not row["N"]:
        return None
    return float(row["a"]) / (float(row["P"]) * float(row["N"]))


def roc_auc(df: DataFrame, label: str, score: str) -> float | None:
    """Exact area under the ROC curve (ties count half)."""
    return roc_auc_from_curve(roc_curve(df, label, score))


def optimal_cutoff(curve: DataFrame) -> float | None:
    """Threshold maximising TPR - FPR; the highest threshold wins ties."""
    row = curve.where(F.col("threshold").isNotNull()).agg(
        F.max_by("threshold", F.struct((F.col("tpr") - F.col("fpr")).alias("j"), F.col("threshold"))).alias("t")
    ).first()
    return row["t"]


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows, R^2 and RMSE of ``prediction`` against ``label`` in one aggregate."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.lit(1.0) - F.try_divide(F.sum(F.pow(y - p, 2)), F.var_pop(y) * F.count(y))).alias("r2"),
        F.sqrt(F.avg(F.pow(y - p, 2))).alias("rmse"),
    )


def misclassified(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows whose prediction differs from the label."""
    return df.where(F.col(label) != F.col(prediction))
