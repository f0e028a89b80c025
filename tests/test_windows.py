"""Range-bucketed running totals and consecutive ids against brute force, with ties and many buckets."""

from __future__ import annotations

import random

import pytest

from caselab.operators.windows import _range_buckets, add_row_id, running_total


@pytest.mark.parametrize("rows_per_range", [1, 20, 1000])
def test_running_total_with_ties_both_directions(spark, rows_per_range):
    rnd = random.Random(1)
    rows = [(rnd.randint(0, 40), rnd.randint(1, 5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, v int")
    for ascending in (True, False):
        got = {r.k: r.v_cum for r in running_total(df, "k", ["v"], ascending=ascending, rows_per_range=rows_per_range).collect()}
        for k in {k for k, _ in rows}:
            expected = sum(v for kk, v in rows if (kk <= k if ascending else kk >= k))
            assert got[k] == expected


@pytest.mark.parametrize("rows_per_range", [3, 60, 1000])
def test_row_ids_are_consecutive_in_order(spark, rows_per_range):
    ids = random.Random(2).sample(range(10_000), 500)
    df = spark.createDataFrame([(i,) for i in ids], "image_id long")
    got = {r.image_id: r.row_id for r in add_row_id(df, "image_id", rows_per_range=rows_per_range).collect()}
    assert [got[i] for i in sorted(ids)] == list(range(1, 501))


def test_ranges_grow_with_the_rows(spark):
    sizes = [r["count"] for r in _range_buckets(spark.range(5000), "id", 50).groupBy("_bucket").count().collect()]
    assert len(sizes) == 100 and max(sizes) <= 60
    assert dict(add_row_id(spark.range(1), "id").dtypes)["row_id"] == "bigint"
