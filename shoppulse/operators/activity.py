"""Daily active devices (DAU): one startup per device and UTC day.

All grouping here is by ``(log_date, mid)`` or ``mid``.  Aggregates run with
map-side partial aggregation, so a hot device (an emulator farm with a few
percent of all launches) is folded inside each map task before the shuffle
and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.time import day_range_ms, utc_date, utc_hour

# Columns of a daily-active-device row, in table order.
DAU_COLUMNS = ["log_date", "mid", "uid", "appid", "area", "os", "ch", "vs", "ts", "log_hour"]
STARTUP_VALUES = ["uid", "appid", "area", "os", "ch", "vs"]


def valid_startups(startups: DataFrame) -> DataFrame:
    """Startups with a device and a time; ``type`` is not checked."""
    return startups.where(F.col("mid").isNotNull() & F.col("ts").isNotNull())


def with_day_hour(startups: DataFrame) -> DataFrame:
    """Add the UTC ``log_date`` and two-digit ``log_hour`` of ``ts``."""
    return (startups.withColumn("log_date", utc_date("ts"))
            .withColumn("log_hour", utc_hour("ts")))


def on_days(startups: DataFrame, first_day: str, last_day: str | None = None,
            before_ms: int = 0) -> DataFrame:
    """Startups whose ``ts`` lies in the UTC days ``[first_day, last_day]``.

    The bound is on the raw ``ts`` column, so it reaches the Parquet scan as
    a pushed range filter.
    """
    start, _ = day_range_ms(first_day, before_ms)
    _, end = day_range_ms(last_day or first_day)
    return startups.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))


def first_startup_per_day(startups: DataFrame) -> DataFrame:
    """One row per ``(log_date, mid)``: the startup with the least ``ts``.

    Ties on ``ts`` go to the least remaining values, so the choice is
    deterministic and running it on its own output changes nothing.  Records
    repeated under the same offset are identical and change nothing either.
    """
    rows = with_day_hour(valid_startups(startups))
    winner = F.min(F.struct("ts", *STARTUP_VALUES))
    return (rows.groupBy("log_date", "mid").agg(winner.alias("w"))
            .select("log_date", "mid", *[F.col(f"w.{c}").alias(c) for c in STARTUP_VALUES],
                    F.col("w.ts").alias("ts"), utc_hour("w.ts").alias("log_hour")))


def daily_counts(startups: DataFrame) -> DataFrame:
    """``(log_date, dau)``: distinct devices per day."""
    rows = with_day_hour(valid_startups(startups))
    return rows.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))


def total_on_day(startups: DataFrame, day: str) -> DataFrame:
    """One row ``dau``: distinct devices active on ``day`` (0 when none)."""
    rows = valid_startups(on_days(startups, day))
    return rows.agg(F.count_distinct("mid").alias("dau"))


def hourly_on_day(startups: DataFrame, day: str) -> DataFrame:
    """``(log_hour, dau)``: each device counted in the hour it was first seen on ``day``."""
    rows = valid_startups(on_days(startups, day))
    first = rows.groupBy("mid").agg(F.min("ts").alias("ts"))
    return (first.groupBy(utc_hour("ts").alias("log_hour"))
            .agg(F.count(F.lit(1)).alias("dau")))


def first_days(startups: DataFrame, until_day: str | None = None) -> DataFrame:
    """``(mid, first_ts, first_date)``: each device's first-ever startup.

    With ``until_day`` only startups up to the end of that day are read, which
    is all a new-device count for that day needs.
    """
    rows = valid_startups(startups)
    if until_day:
        _, end = day_range_ms(until_day)
        rows = rows.where(F.col("ts") < F.lit(end))
    return (rows.groupBy("mid").agg(F.min("ts").alias("first_ts"))
            .withColumn("first_date", utc_date("first_ts")))


def new_devices_on_day(startups: DataFrame, day: str) -> DataFrame:
    """One row ``new_mid``: devices whose first-ever startup is on ``day``."""
    start, _ = day_range_ms(day)
    firsts = first_days(startups, until_day=day)
    return firsts.agg(F.count_if(F.col("first_ts") >= F.lit(start)).alias("new_mid"))


def day_and_new_devices(startups: DataFrame, day: str) -> DataFrame:
    """One row ``(dau, new_mid)`` for ``day`` from a single per-device aggregate.

    Only startups before the end of the day are read.  A device is active on
    the day when it has a startup on it, and new when its first startup is on
    it.
    """
    start, end = day_range_ms(day)
    rows = valid_startups(startups).where(F.col("ts") < F.lit(end))
    per_device = rows.groupBy("mid").agg(
        F.min("ts").alias("first_ts"),
        F.max(F.col("ts") >= F.lit(start)).alias("active"))
    return per_device.agg(
        F.count_if(F.col("active")).alias("dau"),
        F.count_if(F.col("first_ts") >= F.lit(start)).alias("new_mid"))


def dedup_counts(startups: DataFrame) -> DataFrame:
    """Per day: startup records in (one per offset) and DAU rows kept."""
    rows = with_day_hour(valid_startups(startups))
    return rows.groupBy("log_date").agg(
        F.count_distinct("topic_offset").alias("startup_rows"),
        F.count_distinct("mid").alias("dau_rows"))


def drop_seen(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Startups of ``batch`` whose ``(log_date, mid)`` is not in ``seen``.

    ``seen`` is first reduced to distinct pairs (a partial aggregate, so a hot
    device is folded inside each map task).  The seen set grows all day, so no
    broadcast is forced: the planner picks one only while the set's measured
    size allows it, and otherwise shuffles both sides on the pair.
    """
    pairs = seen.select("log_date", "mid").distinct()
    return batch.join(pairs, ["log_date", "mid"], "left_anti")


def seen_pairs(startups: DataFrame) -> DataFrame:
    """The distinct ``(log_date, mid)`` pairs of valid startups."""
    return with_day_hour(valid_startups(startups)).select("log_date", "mid").distinct()


def approx_daily(startups: DataFrame, first_day: str | None = None,
                 last_day: str | None = None, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct devices per day and over the whole range.

    Each day is summarised once into a mergeable HLL sketch (a few KB); the
    range estimate unions the day sketches instead of rescanning startups (the
    planner reuses the one per-day aggregation for both outputs).
    With ``lg_config_k=14`` the relative standard error is under 1 %.
    """
    rows = valid_startups(startups)
    if first_day:
        rows = rows.where(F.col("ts") >= F.lit(day_range_ms(first_day)[0]))
    if last_day:
        rows = rows.where(F.col("ts") < F.lit(day_range_ms(last_day)[1]))
    daily = (rows.groupBy(utc_date("ts").alias("log_date"))
             .agg(F.hll_sketch_agg("mid", lg_config_k).alias("sketch")))
    per_day = daily.select("log_date", F.hll_sketch_estimate("sketch").cast("double")
                           .alias("dau_estimate"))
    whole = daily.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("date").alias("log_date"),
        F.hll_sketch_estimate("sketch").cast("double").alias("dau_estimate"))
    return per_day.unionByName(whole)
