"""Exact quantiles of an integer column without sorting or collecting it.

Each pass counts the rows of the current value range in at most ``buckets``
equal-width buckets (one aggregate whose result has at most ``buckets``
rows), keeps the bucket holding the wanted rank and narrows the range to it.
When the range is narrower than ``buckets`` values, a last pass counts exact
values.  A 64-bit range needs at most seven passes; each pass is a scan
with a pushed range filter.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, col: str, k: int, buckets: int = 4096) -> int:
    """The value of 0-based rank ``k`` among the non-null values of ``col``."""
    values = df.select(F.col(col).cast("long").alias("x")).where(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        raise ValueError(f"{col} has no values")
    while True:
        in_range = values.where((F.col("x") >= F.lit(lo)) & (F.col("x") <= F.lit(hi)))
        span = hi - lo + 1
        if span <= buckets:
            counts = in_range.groupBy("x").count().collect()
            for row in sorted(counts, key=lambda r: r["x"]):
                if k < row["count"]:
                    return int(row["x"])
                k -= row["count"]
            raise ValueError("rank beyond the number of values")
        width = math.ceil(span / buckets)
        bucket = F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).alias("b")
        counts = in_range.groupBy(bucket).count().collect()
        for row in sorted(counts, key=lambda r: r["b"]):
            if k < row["count"]:
                lo, hi = lo + row["b"] * width, min(hi, lo + (row["b"] + 1) * width - 1)
                break
            k -= row["count"]
        else:
            raise ValueError("rank beyond the number of values")


def median(df: DataFrame, col: str) -> float:
    """Exact median of the non-null values of an integer column (mean of the middle two)."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        raise ValueError(f"{col} has no values")
    lower = kth_smallest(df, col, (n - 1) // 2)
    upper = lower if n % 2 else kth_smallest(df, col, n // 2)
    return (lower + upper) / 2
