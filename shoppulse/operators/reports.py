"""Dashboard reports: totals tiles and hourly today-versus-yesterday series.

A report reads both of its days in one scan (a pushed ``ts`` range filter or
a date filter) and splits them with conditional aggregates, instead of
running one query per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse import config
from shoppulse.functions.time import checked_day, previous_day, utc_hour
from shoppulse.operators import activity as A
from shoppulse.operators import orders as O


def dau_first_hours(startups: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``(log_date, mid, log_hour)``: the hour each device was first seen per day."""
    rows = A.with_day_hour(A.valid_startups(A.on_days(startups, first_day, last_day)))
    return (rows.groupBy("log_date", "mid").agg(F.min("ts").alias("ts"))
            .select("log_date", "mid", utc_hour("ts").alias("log_hour")))


def dau_today_yesterday(startups: DataFrame, day: str) -> DataFrame:
    """``(hour, today, yesterday)`` device counts; a day without devices in the hour is null."""
    yday = previous_day(day)
    firsts = dau_first_hours(startups, yday, day)
    is_today = F.col("log_date") == F.lit(day).cast("date")
    return (firsts.groupBy(F.col("log_hour").alias("hour"))
            .agg(F.nullif(F.count_if(is_today), F.lit(0)).cast("long").alias("today"),
                 F.nullif(F.count_if(~is_today), F.lit(0)).cast("long").alias("yesterday")))


def order_today_yesterday(dated: DataFrame, day: str) -> DataFrame:
    """``(hour, today, yesterday)`` summed order amounts; null without an amount."""
    yday = previous_day(day)
    day = checked_day(day)
    rows = dated.where(F.col("create_date").isin(F.lit(day).cast("date"),
                                                 F.lit(yday).cast("date")))
    is_today = F.col("create_date") == F.lit(day).cast("date")
    return (rows.groupBy(F.col("create_hour").alias("hour"))
            .agg(F.sum(F.when(is_today, F.col("total_amount"))).cast("decimal(16,2)")
                 .alias("today"),
                 F.sum(F.when(~is_today, F.col("total_amount"))).cast("decimal(16,2)")
                 .alias("yesterday")))


def _as_map(hourly: DataFrame, hour: str, value: str, metric: str) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct(F.col(hour), F.col(value).cast("double"))))
    return hourly.agg(F.map_from_entries(entries).alias("hours")).select(
        F.lit(metric).alias("metric"), F.col("hours").cast("map<string,double>"))


def hourly_map(startups: DataFrame, dated: DataFrame, day: str) -> DataFrame:
    """Two rows ``(metric, hours)``: each hour with data mapped to its value."""
    dau = A.hourly_on_day(startups, day)
    amounts = O.amount_hourly(dated, day).withColumn(
        "order_amount", F.coalesce(F.col("order_amount"), F.lit(0)))
    return _as_map(dau, "log_hour", "dau", "dau").unionByName(
        _as_map(amounts, "create_hour", "order_amount", "order_amount"))


def hour_axis(spark: SparkSession) -> DataFrame:
    """The 24 two-digit hours '00' to '23'."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def _dense(axis: DataFrame, series: DataFrame, metric: str) -> DataFrame:
    return (axis.join(series, "hour", "left")
            .select(F.lit(metric).alias("metric"), "hour",
                    F.coalesce(F.col("today").cast("double"), F.lit(0.0)).alias("today"),
                    F.coalesce(F.col("yesterday").cast("double"), F.lit(0.0)).alias("yesterday")))


def hourly_dense(spark: SparkSession, startups: DataFrame, dated: DataFrame,
                 day: str) -> DataFrame:
    """48 rows: both metrics on the full 24-hour axis, missing hours as 0."""
    axis = hour_axis(spark)
    return _dense(axis, dau_today_yesterday(startups, day), "dau").unionByName(
        _dense(axis, order_today_yesterday(dated, day), "order_amount"))


def realtime_total(startups: DataFrame, dated: DataFrame, day: str,
                   tiles: list[tuple[str, str]] = config.TOTAL_TILES) -> DataFrame:
    """Three tiles ``(position, id, name, value)``: DAU, new devices, order amount.

    Both device tiles come from one scan and one per-device aggregate.
    """
    devices = A.day_and_new_devices(startups, day)
    values = {
        "dau": devices.select(F.col("dau").cast("double").alias("value")),
        "new_mid": devices.select(F.col("new_mid").cast("double").alias("value")),
        "order_amount": O.amount_total(dated, day).select(
            F.col("order_amount").cast("double").alias("value")),
    }
    parts = [values[tile_id].select(F.lit(pos).alias("position"), F.lit(tile_id).alias("id"),
                                    F.lit(name).alias("name"), "value")
             for pos, (tile_id, name) in enumerate(tiles, start=1)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
