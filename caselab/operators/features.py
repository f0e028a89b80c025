"""Feature preparation: splits, scalers, one-hot encoding, class weights, PCA and VIF.

Learned state (scaling statistics, category levels, principal axes) is a
bounded table per column, level or component: it is fitted with one
aggregate on the training rows, fetched to the driver, and applied to any
rows as plain column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselab.operators.stats import correlation_dense


def hash_fraction(key, seed: int = 42) -> Column:
    """A repeatable number in [0, 1) from a key and a seed (first 8 hex digits of md5('seed:key'))."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def train_test_split(df: DataFrame, key: str, train: float = 0.7, seed: int = 42, col: str = "split") -> DataFrame:
    """Label each row 'train' or 'test' by a hash of the seed and its key: disjoint and repeatable."""
    return df.withColumn(col, F.when(hash_fraction(key, seed) < train, F.lit("train")).otherwise(F.lit("test")))


def stratified_split(df: DataFrame, key: str, label: str, train: float = 0.2, seed: int = 42, col: str = "split") -> DataFrame:
    """Label the share ``train`` of each class, rounded up, as 'train' and the rest as 'test'.

    The rows of a class are ordered by a hash of the key.  The quantile of the
    hashes is found from partial summaries, so no class is gathered in one task.
    """
    hashed = df.withColumn("_hash", hash_fraction(key, seed))
    quota = hashed.groupBy(label).agg(F.percentile_approx("_hash", train, 100_000).alias("_last"))
    quota = quota.select(F.col(label).alias("_label"), "_last")
    split = F.when(F.col("_hash") <= F.col("_last"), F.lit("train")).otherwise(F.lit("test"))
    joined = hashed.join(quota, F.col(label).eqNullSafe(F.col("_label")))
    return joined.withColumn(col, split).drop("_hash", "_last", "_label")


@dataclass
class Scaler:
    """Per-column centre and scale fitted on training rows."""

    centre: dict = field(default_factory=dict)
    scale: dict = field(default_factory=dict)

    def transform(self, df: DataFrame, cols=None, suffix: str = "") -> DataFrame:
        cols = cols or list(self.centre)
        out = {}
        for c in cols:
            s = self.scale[c]
            v = (F.col(f"`{c}`").cast("double") - F.lit(self.centre[c])) / F.lit(s) if s else F.lit(0.0)
            out[f"{c}{suffix}"] = v
        return df.withColumns(out)

    def to_rows(self):
        return [(c, float(self.centre[c]), float(self.scale[c])) for c in self.centre]


def fit_standard_scaler(df: DataFrame, cols) -> Scaler:
    """Mean and population standard deviation per column (a constant column scales to 0)."""
    cols = list(cols)
    row = df.agg(
        *[F.avg(F.col(f"`{c}`")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(f"`{c}`")).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    return Scaler(
        {c: row[f"m{i}"] or 0.0 for i, c in enumerate(cols)},
        {c: (row[f"s{i}"] or 0.0) for i, c in enumerate(cols)},
    )


def fit_minmax_scaler(df: DataFrame, cols) -> Scaler:
    """Minimum and range per column; test values outside the training range are not clipped."""
    cols = list(cols)
    row = df.agg(
        *[F.min(F.col(f"`{c}`")).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(F.col(f"`{c}`")).alias(f"hi{i}") for i, c in enumerate(cols)],
    ).first()
    centre, scale = {}, {}
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        centre[c] = float(lo or 0.0)
        scale[c] = float(hi - lo) if lo is not None and hi is not None else 0.0
    return Scaler(centre, scale)


def standard_scale(df: DataFrame, cols, fit_on: DataFrame | None = None) -> DataFrame:
    """Centre and divide by the population deviation of ``fit_on`` (default: ``df``)."""
    return fit_standard_scaler(fit_on if fit_on is not None else df, cols).transform(df, cols)


def minmax_scale(df: DataFrame, cols, fit_on: DataFrame | None = None) -> DataFrame:
    """Scale to the training range; a constant column maps to 0."""
    return fit_minmax_scaler(fit_on if fit_on is not None else df, cols).transform(df, cols)


def strongest_features(df: DataFrame, features: str, label: str, n: int) -> list[int]:
    """Positions of the ``n`` features left when the weakest is removed again and again.

    The weakest is the one with the smallest coefficient in a least-squares fit
    of the standardised features.  All fits come from one correlation matrix,
    which takes one pass over the rows and d^2 numbers for d features.
    """
    both = VectorAssembler(inputCols=[features, label], outputCol="_all").transform(df)
    corr = Correlation.corr(both, "_all").first()[0].toArray()
    constant = np.isnan(corr[:-1, -1])
    left = [i for i in range(len(corr) - 1) if not constant[i]]
    target = corr[left, -1]
    inverse = np.linalg.inv(corr[np.ix_(left, left)] + 1e-6 * np.eye(len(left)))
    while len(left) > n:
        weakest = int(np.argmin(np.abs(inverse @ target)))
        inverse = inverse - np.outer(inverse[:, weakest], inverse[weakest]) / inverse[weakest, weakest]
        inverse = np.delete(np.delete(inverse, weakest, 0), weakest, 1)
        target = np.delete(target, weakest)
        del left[weakest]
    return left


def class_weights(df: DataFrame, label: str, weight_col: str = "weight", fixed: dict | None = None) -> DataFrame:
    """Row weight n / (classes x class size) ('balanced'), or a fixed weight per class."""
    if fixed is None:
        counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
        total = sum(counts.values())
        fixed = {k: total / (len(counts) * v) for k, v in counts.items()}
    m = F.create_map(*[z for k, v in fixed.items() for z in (F.lit(k), F.lit(float(v)))])
    return df.withColumn(weight_col, m[F.col(label)])


def vif_from_correlation(corr: np.ndarray) -> list:
    """Variance inflation factors, None for a feature that the others explain entirely.

    For least squares with an intercept, 1 / (1 - R^2) of a feature is its
    diagonal entry in the inverse correlation matrix.  Where features depend on
    each other, directions without variance have no inverse: features that take
    part in one have no factor, and for the others these directions don't
    matter.  A constant feature has no correlations (NaN); nothing explains it
    better than its mean, so its factor is None and the others are as without it.
    """
    varies = ~np.isnan(np.where(np.eye(len(corr), dtype=bool), np.nan, corr)).all(axis=1) if len(corr) > 1 else np.ones(len(corr), bool)
    values, axes = np.linalg.eigh(corr[np.ix_(varies, varies)])
    flat = values <= 1e-12 * len(corr)
    depends = (axes[:, flat] ** 2).sum(axis=1) > 1e-9
    factors = (axes[:, ~flat] ** 2 / values[~flat]).sum(axis=1)
    found = iter(None if d else float(f) for d, f in zip(depends, factors, strict=True))
    return [next(found) if v else None for v in varies]


def vif(df: DataFrame, cols) -> list:
    """VIF of each column against the others (least squares with intercept), one distributed pass."""
    return vif_from_correlation(correlation_dense(df, cols))


@dataclass
class PrincipalAxes:
    """Principal components of standardised columns (eigenvectors of the correlation matrix)."""

    cols: list
    eigenvalues: np.ndarray
    vectors: np.ndarray  # columns are components

    def explained_ratio(self) -> np.ndarray:
        total = float(np.sum(self.eigenvalues))
        return self.eigenvalues / total if total else self.eigenvalues

    def scores(self, df: DataFrame, k: int, prefix: str = "pc") -> DataFrame:
        """Append component scores ``pc1..pck`` computed from already standardised columns."""
        out = {}
        for j in range(k):
            expr = None
            for i, c in enumerate(self.cols):
                term = F.col(f"`{c}`") * F.lit(float(self.vectors[i, j]))
                expr = term if expr is None else expr + term
            out[f"{prefix}{j + 1}"] = expr
        return df.withColumns(out)


def fit_pca(df: DataFrame, cols) -> PrincipalAxes:
    """Components of the correlation matrix, largest first, each signed so its largest |entry| is positive."""
    corr = correlation_dense(df, cols)
    corr = np.nan_to_num(corr, nan=0.0)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    for j in range(vecs.shape[1]):
        i = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[i, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return PrincipalAxes(list(cols), vals, vecs)


def variance_table(spark, ratios, target: float = 0.9):
    """Rows (component, explained_ratio, cumulative_ratio, reaches_target) from explained ratios."""
    cum = np.cumsum(ratios)
    first = next((i for i, c in enumerate(cum) if c >= target - 1e-12), len(cum) - 1)
    rows = [(i + 1, float(r), float(cum[i]), i == first) for i, r in enumerate(ratios)]
    return rows
