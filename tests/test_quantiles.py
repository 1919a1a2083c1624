"""Exact median by histogram passes equals the median of a plain sort."""

import random
import statistics

import pytest

from shoppulse.operators import quantiles as Q


@pytest.mark.parametrize("values", [
    [5],
    [3, 1],
    [7, 7, 7, 7],
    [-10, 4, 4, 9, 1_000_000_000_000],
    list(range(10_001)),
    [random.Random(3).randrange(-2**40, 2**40) for _ in range(5000)] + [None, None],
])
def test_median_matches_sorted_median(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    present = [v for v in values if v is not None]
    assert Q.median(df, "x") == statistics.median(present)


def test_kth_smallest_with_small_buckets(spark):
    values = [random.Random(5).randrange(0, 10**9) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    ordered = sorted(values)
    for k in (0, 1, 1499, 2999):
        assert Q.kth_smallest(df, "x", k, buckets=16) == ordered[k]
