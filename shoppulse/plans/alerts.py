"""Coupon-abuse reports and account rings over ``event_logs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.config import DEFAULT_REPORT_DAY
from shoppulse.config import COUPON_ACTION
from shoppulse.functions.time import ms_timestamp, utc_date
from shoppulse.operators import alerts as AL
from shoppulse.operators import graph as G
from shoppulse.plans.keyed_table import KeyedTable
from shoppulse.sources.logs import once_per_offset
from shoppulse.sources.tables import read_table

ALERT_INPUT = ["topic_offset", "mid", "uid", "evid", "itemid", "ts"]


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event-topic columns the alert rule reads."""
    return read_table(spark, base_dir, "event_logs", ALERT_INPUT)


def alert_table(spark: SparkSession, root: str) -> KeyedTable:
    """The alert store: key ``alert_id``, the latest window wins, partitioned by day."""
    return KeyedTable(spark, root, keys=["alert_id"], order_cols=["ts"], keep="last",
                      partition_col="alert_date")


def device_window_profile(spark: SparkSession, base_dir: str,
                          day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Every device window ending on ``day``: coupon accounts and items, trail, click."""
    profiled = AL.day_profiles(events(spark, base_dir), day)
    return profiled.select(
        "mid", ms_timestamp("window_start_ms").alias("window_start"),
        ms_timestamp("window_end_ms").alias("window_end"),
        "uids", "item_ids", "events", "has_click")


def alert_flag(spark: SparkSession, base_dir: str, day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Whether the rule fires for each device window ending on ``day``."""
    flags = AL.day_flags(events(spark, base_dir), day)
    return flags.select("mid", ms_timestamp("window_end_ms").alias("window_end"),
                        "coupon_accounts", "flag")


def coupon_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flagged device window over the whole history."""
    return AL.flagged_windows(events(spark, base_dir))


def alert_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """At most one alert per device and clock minute, the latest window winning."""
    return AL.per_minute(AL.flagged_windows(events(spark, base_dir), last_of_minute=True))


def alert_cancellations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts that a later or late item click withdrew, with the times of both."""
    arrivals = read_table(spark, base_dir, "event_arrivals", ["topic_offset", "arrived_ms"])
    return AL.cancellations(events(spark, base_dir).join(arrivals, "topic_offset"))


def device_account_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account rings linked through shared devices by coupon claims, with sizes."""
    rows = read_table(spark, base_dir, "event_logs", ["mid", "uid", "evid"])
    links = G.coupon_links(rows)
    return G.ring_sizes(links, G.components(links))


def hot_device_report(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Devices whose share of a day's events is at least ``min_share``.

    One row per (event_date, mid) over the bound: events, accounts (distinct
    non-null uid), coupons, and share of the day's events.  A replayed record counts once.  Counts per device
    are partial aggregates, so the hot device itself is folded map-side; the
    day totals are a second small aggregate joined on the day.
    """
    records = read_table(spark, base_dir, "event_logs", ["topic_offset", "mid", "uid", "evid", "ts"])
    rows = (once_per_offset(records).where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
            .withColumn("event_date", utc_date("ts")))
    per_device = rows.groupBy("event_date", "mid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("uid").alias("accounts"),
        F.count_if(F.col("evid") == F.lit(COUPON_ACTION)).alias("coupons"))
    per_day = rows.groupBy("event_date").agg(F.count(F.lit(1)).alias("day_events"))
    return (per_device.join(per_day, "event_date")
            .withColumn("share", F.col("events") / F.col("day_events"))
            .where(F.col("share") >= F.lit(min_share))
            .select("event_date", "mid", "events", "accounts", "coupons", "share"))


def write_alerts(table: KeyedTable, alerts: DataFrame, batch_id: int | str) -> None:
    """Upsert a batch of alerts; an empty batch changes nothing.

    Readers keep one row per alert, so the batch is not reduced before it is stored.
    """
    table.write_batch(alerts, batch_id, reduce=False)


# -- expected results as DuckDB SQL over the same tables, used by the tests ------
# The window expansion here is brute force (no pruning), so it also checks the
# pruned plan.

# Every (device, 300 s window sliding by 5 s) with its profile.
ALL_WINDOW_PROFILES_SQL = """
WITH ev AS (SELECT DISTINCT ON (topic_offset) topic_offset, mid, uid, evid, itemid, ts
            FROM event_logs WHERE mid IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT *, unnest(generate_series(CAST(floor(ts / 5000.0) AS BIGINT) * 5000 - 295000,
                                       CAST(floor(ts / 5000.0) AS BIGINT) * 5000, 5000)) AS ws
      FROM ev)
SELECT mid, ws, ws + 300000 AS we,
       coalesce(list_sort(list(DISTINCT uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL)),
                []) AS uids,
       coalesce(list_sort(list(DISTINCT itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL)),
                []) AS item_ids,
       coalesce(list(evid ORDER BY ts, evid) FILTER (WHERE evid IS NOT NULL), []) AS events,
       coalesce(bool_or(evid = 'clickItem'), false) AS has_click
FROM w GROUP BY mid, ws
"""

FLAGGED_WINDOWS_SQL = f"""
SELECT mid, we AS ts, uids, item_ids, events FROM ({ALL_WINDOW_PROFILES_SQL})
WHERE len(uids) >= 3 AND NOT has_click
"""

ALERTS_PER_MINUTE_SQL = f"""
WITH f AS (SELECT *, mid || '_' || CAST(CAST(floor(ts / 60000.0) AS BIGINT) AS VARCHAR) AS alert_id
           FROM ({FLAGGED_WINDOWS_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC) AS rn FROM f)
SELECT alert_id, DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS alert_date,
       mid, uids, item_ids, events, ts
FROM r WHERE rn = 1
"""

DAY_WINDOW_PROFILES_SQL = f"""
SELECT mid, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       uids, item_ids, events, has_click
FROM ({ALL_WINDOW_PROFILES_SQL})
WHERE we >= 1741132800000 AND we < 1741219200000
"""

DAY_WINDOW_FLAGS_SQL = f"""
SELECT mid, make_timestamp(we * 1000) AS window_end, CAST(len(uids) AS BIGINT) AS coupon_accounts,
       len(uids) >= 3 AND NOT has_click AS flag
FROM ({ALL_WINDOW_PROFILES_SQL})
WHERE we >= 1741132800000 AND we < 1741219200000
"""

STORED_ALERTS_SQL = f"""
SELECT alert_id, alert_date, mid, uids, ts FROM ({ALERTS_PER_MINUTE_SQL})
"""

HOT_DEVICES_SQL = """
WITH e AS (SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS event_date
           FROM (SELECT DISTINCT topic_offset, mid, uid, evid, ts FROM event_logs)
           WHERE mid IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT event_date, mid, count(*) AS events, count(DISTINCT uid) AS accounts,
             count(*) FILTER (WHERE evid = 'coupon') AS coupons
      FROM e GROUP BY event_date, mid),
t AS (SELECT event_date, count(*) AS day_events FROM e GROUP BY event_date)
SELECT d.event_date, mid, events, accounts, coupons, events / day_events AS share
FROM d JOIN t USING (event_date) WHERE events / day_events >= 0.01
"""
