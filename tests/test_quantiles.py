"""Exact quantiles against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from caselab.operators.quantiles import quantiles

PROBS = [0.0, 0.05, 0.25, 0.5, 0.7, 0.99, 1.0]


def test_quantiles_equal_numpy(spark):
    draw = np.random.default_rng(1)
    tail = draw.lognormal(0, 6, 3000).tolist()
    few = draw.integers(-2, 3, 3000).tolist()
    groups = draw.choice(["a", "b", "only nulls", ""], 3000).tolist()
    rows = [(g or None, None if g == "only nulls" or i % 11 == 0 else t, f) for i, (g, t, f) in enumerate(zip(groups, tail, few, strict=True))]
    df = spark.createDataFrame([*rows, ("a", float("nan"), 1)], "g string, `the tail` double, few long").repartition(7)
    found = {(g, c): values for g, c, values in quantiles(df, ["the tail", "few"], PROBS, "g")}
    assert len(found) == 8
    for (g, c), values in found.items():
        held = [r[1 + (c == "few")] for r in [*rows, ("a", None, 1)] if r[0] == g]
        held = [v for v in held if v is not None]
        assert values == (pytest.approx(np.quantile(held, PROBS).tolist(), rel=1e-12) if held else [None] * len(PROBS))


def test_quantiles_of_no_rows(spark):
    df = spark.createDataFrame([], "g string, v double")
    assert quantiles(df, ["v"], [0.5]) == [(None, "v", [None])]
    assert quantiles(df, ["v"], [0.5], "g") == []
