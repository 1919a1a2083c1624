"""As-of joins: for each row the latest of another table at or before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.time import HOUR_MS


def latest_before(rows: DataFrame, states: DataFrame, key: str, values: list[str], tie: str,
                  ts: str = "ts", bucket_ms: int = HOUR_MS) -> DataFrame:
    """``rows`` with ``values`` of the latest of ``states`` with the same ``key`` at or before ``ts``.

    Of states at one ``ts`` the greatest ``tie`` counts; without any the values are null.
    Rows and states meet in buckets of time, so a key with very many rows is dealt over many
    tasks.  Only the last state of each bucket is carried on to the key's later buckets.
    Rows with a null key or time get nulls; the names in ``values`` must be new to ``rows``.
    """
    found = F.struct(*values).alias("found")
    bucket = F.floor(F.col(ts) / F.lit(bucket_ms))
    own = F.struct(*rows.columns)
    keyed = F.col(key).isNotNull() & F.col(ts).isNotNull()
    known = states.where(keyed).select(key, ts, bucket.alias("bucket"), tie, found)
    asked = rows.where(keyed).select(key, ts, bucket.alias("bucket"), own.alias("own"))
    both = known.unionByName(asked, allowMissingColumns=True)

    # Rows come behind the states of the same time.
    order = Window.partitionBy(key, "bucket").orderBy(ts, F.col("own").isNotNull(), tie)
    within = both.withColumn("found", F.last("found", ignorenulls=True).over(order)).where(
        "own is not null")
    last = F.max_by("found", F.when(F.col("own").isNull(), F.struct(ts, tie)))
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(key, "bucket").agg(last.alias("last")).select(
        key, "bucket", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    joined = within.join(carried, [key, "bucket"]).select(
        "own.*", F.coalesce("found", "carried").alias("found")).select(*rows.columns, "found.*")
    return joined.unionByName(rows.where(~keyed), allowMissingColumns=True)
