"""Daily-active-device reports and table jobs over ``startup_logs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.config import DEFAULT_REPORT_DAY
from shoppulse.functions.time import utc_date, utc_hour
from shoppulse.operators import activity as A
from shoppulse.operators import quantiles as Q
from shoppulse.plans.keyed_table import KeyedTable
from shoppulse.session import run_dir
from shoppulse.sources.tables import read_table

STARTUP_COLUMNS = ["topic_offset", "type", "mid", "uid", "appid", "area", "os", "ch", "vs", "ts"]


def startups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The startup topic with every startup column."""
    return read_table(spark, base_dir, "startup_logs", STARTUP_COLUMNS)


def dau_table(spark: SparkSession, root: str) -> KeyedTable:
    """The daily-active-device table: key ``(log_date, mid)``, earliest ``ts`` wins."""
    return KeyedTable(spark, root, keys=["log_date", "mid"], order_cols=["ts"],
                      keep="first", partition_col="log_date")


def offset_batches(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows into ``n_batches`` consecutive ``topic_offset`` ranges."""
    bounds = df.agg(F.min("topic_offset").alias("lo"), F.max("topic_offset").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return []
    width = (hi - lo) // n_batches + 1
    return [df.where((F.col("topic_offset") >= F.lit(lo + i * width))
                     & (F.col("topic_offset") < F.lit(lo + (i + 1) * width)))
            for i in range(n_batches)]


def load_dau_batch(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Reduce one batch of startups to DAU rows and upsert them."""
    table.write_batch(A.first_startup_per_day(batch), batch_id, reduce=False)


# -- reports ---------------------------------------------------------------

def startup_date_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each startup record (one per offset) with its UTC log date and hour."""
    rows = read_table(spark, base_dir, "startup_logs", ["topic_offset", "ts"])
    return (rows.groupBy("topic_offset").agg(F.min("ts").alias("ts"))
            .select("topic_offset", utc_date("ts").alias("log_date"),
                    utc_hour("ts").alias("log_hour")))


def dau_first_startup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One startup per device and UTC day, the earliest, for all days."""
    return A.first_startup_per_day(startups(spark, base_dir)).select(*A.DAU_COLUMNS)


def dau_total(spark: SparkSession, base_dir: str, day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Distinct devices with a valid startup on ``day``."""
    return A.total_on_day(read_table(spark, base_dir, "startup_logs", ["mid", "ts"]), day)


def dau_hourly(spark: SparkSession, base_dir: str, day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """A day's devices counted in the hour each was first seen."""
    return A.hourly_on_day(read_table(spark, base_dir, "startup_logs", ["mid", "ts"]), day)


def dau_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct devices for every day with a startup."""
    return A.daily_counts(read_table(spark, base_dir, "startup_logs", ["mid", "ts"]))


def dau_dedup_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, startup records in and daily-active rows kept."""
    rows = read_table(spark, base_dir, "startup_logs", ["topic_offset", "mid", "ts"])
    return A.dedup_counts(rows)


def new_devices(spark: SparkSession, base_dir: str, day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Devices whose first-ever startup is on ``day``."""
    return A.new_devices_on_day(read_table(spark, base_dir, "startup_logs", ["mid", "ts"]), day)


def approx_dau_range(spark: SparkSession, base_dir: str, first_day: str | None = None,
                     last_day: str | None = None) -> DataFrame:
    """Estimated devices per day and over the range, from mergeable sketches."""
    rows = read_table(spark, base_dir, "startup_logs", ["mid", "ts"])
    return A.approx_daily(rows, first_day, last_day)


def dau_anti_join(spark: SparkSession, base_dir: str, split_offset: float | None = None) -> DataFrame:
    """Startups after ``split_offset`` whose device was not seen that day before it.

    The default split is the exact median offset, found with a few bounded
    histogram passes instead of a sort.
    """
    rows = A.with_day_hour(A.valid_startups(
        read_table(spark, base_dir, "startup_logs", ["topic_offset", "mid", "uid", "ts"])))
    if split_offset is None:
        split_offset = Q.median(read_table(spark, base_dir, "startup_logs", ["topic_offset"]),
                                "topic_offset")
    earlier = rows.where(F.col("topic_offset") <= F.lit(split_offset))
    batch = rows.where(F.col("topic_offset") > F.lit(split_offset)).dropDuplicates(["topic_offset"])
    return A.drop_seen(batch, earlier).select("topic_offset", "mid", "uid", "ts", "log_date")


def dau_seen_set(spark: SparkSession, base_dir: str, n_batches: int = 4,
                 root: str | None = None) -> DataFrame:
    """Grow a stored per-day seen set batch by batch; return the final set.

    Each batch adds only the pairs the stored set lacks, reading just the
    partitions of the batch's days.
    """
    table = KeyedTable(spark, root or run_dir(spark, "seen-set"), keys=["log_date", "mid"],
                       order_cols=[], partition_col="log_date")
    rows = A.valid_startups(read_table(spark, base_dir, "startup_logs",
                                       ["topic_offset", "mid", "ts"]))
    for batch_id, batch in enumerate(offset_batches(rows, n_batches)):
        pairs = A.seen_pairs(batch)
        if table.exists():
            days = [r["log_date"].isoformat()
                    for r in pairs.select("log_date").distinct().collect()]
            pairs = A.drop_seen(pairs, table.read(days, exclude_batch=batch_id))
        table.write_batch(pairs, batch_id, reduce=False)
    return table.read()


def table_scan_day(spark: SparkSession, base_dir: str, day: str = DEFAULT_REPORT_DAY,
                   root: str | None = None) -> DataFrame:
    """Read one day of the DAU table, touching only that day's partition.

    Without ``root`` the table is first built from the startup history.
    """
    table = dau_table(spark, root or run_dir(spark, "dau"))
    if root is None:
        table.replace_all(A.first_startup_per_day(startups(spark, base_dir)))
    return table.read([day]).select(*A.DAU_COLUMNS)


def dau_backfill(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the whole DAU table from the full history and read it back.

    Each day switches to its rebuilt rows only once they are complete; days
    without any valid startup disappear.
    """
    table = dau_table(spark, root or run_dir(spark, "dau"))
    table.replace_all(A.first_startup_per_day(startups(spark, base_dir)))
    return table.read().select("log_date", "mid", "ts", "log_hour")


def dau_by_channel_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active devices per install channel and app version.

    Each device counts once per day, under the channel and version of its
    earliest startup that day (the row the DAU table keeps), so a day's
    counts add up to its DAU.
    """
    rows = A.first_startup_per_day(startups(spark, base_dir))
    return (rows.groupBy("log_date", "ch", "vs")
            .agg(F.count(F.lit(1)).alias("dau")))


# -- expected results as DuckDB SQL over the same tables, used by the tests ------

# Valid startups with their UTC day and two-digit hour.
VALID_STARTUPS_SQL = """
SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS log_date,
       lpad(CAST(CAST(floor((ts % 86400000) / 3600000.0) AS INTEGER) AS VARCHAR), 2, '0') AS log_hour
FROM startup_logs WHERE mid IS NOT NULL AND ts IS NOT NULL
"""

STARTUP_DATE_HOUR_SQL = """
WITH o AS (SELECT topic_offset, min(ts) AS ts FROM startup_logs GROUP BY topic_offset)
SELECT topic_offset, DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS log_date,
       lpad(CAST(CAST(floor((ts % 86400000) / 3600000.0) AS INTEGER) AS VARCHAR), 2, '0') AS log_hour
FROM o
"""

FIRST_STARTUP_PER_DAY_SQL = f"""
WITH v AS ({VALID_STARTUPS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, uid NULLS FIRST,
        appid NULLS FIRST, area NULLS FIRST, os NULLS FIRST, ch NULLS FIRST, vs NULLS FIRST) AS rn
      FROM v)
SELECT log_date, mid, uid, appid, area, os, ch, vs, ts, log_hour FROM r WHERE rn = 1
"""

DAU_TOTAL_SQL = f"""
SELECT count(DISTINCT mid) AS dau FROM ({VALID_STARTUPS_SQL}) WHERE log_date = DATE '2025-03-05'
"""

DAU_HOURLY_SQL = f"""
WITH f AS (SELECT mid, min(ts) AS ts FROM ({VALID_STARTUPS_SQL})
           WHERE log_date = DATE '2025-03-05' GROUP BY mid)
SELECT lpad(CAST(CAST(floor((ts % 86400000) / 3600000.0) AS INTEGER) AS VARCHAR), 2, '0') AS log_hour,
       count(*) AS dau
FROM f GROUP BY 1
"""

DAU_ANTI_JOIN_SQL = f"""
WITH v AS ({VALID_STARTUPS_SQL}), k AS (SELECT median(topic_offset) AS k FROM startup_logs),
e AS (SELECT log_date, mid FROM v, k WHERE topic_offset <= k.k),
n AS (SELECT v.* FROM v, k WHERE topic_offset > k.k)
SELECT DISTINCT topic_offset, mid, uid, ts, log_date FROM n
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.log_date = n.log_date AND e.mid = n.mid)
"""

SEEN_PAIRS_SQL = f"""
SELECT DISTINCT log_date, mid FROM ({VALID_STARTUPS_SQL})
"""

FIRST_SEEN_PER_DAY_SQL = f"""
WITH f AS (SELECT log_date, mid, min(ts) AS ts FROM ({VALID_STARTUPS_SQL}) GROUP BY log_date, mid)
SELECT log_date, mid, ts,
       lpad(CAST(CAST(floor((ts % 86400000) / 3600000.0) AS INTEGER) AS VARCHAR), 2, '0') AS log_hour
FROM f
"""

DEDUP_COUNTS_SQL = f"""
SELECT log_date, count(DISTINCT topic_offset) AS startup_rows, count(DISTINCT mid) AS dau_rows
FROM ({VALID_STARTUPS_SQL}) GROUP BY log_date
"""

NEW_DEVICES_SQL = f"""
SELECT count(*) AS new_mid FROM (SELECT mid, min(ts) AS ts FROM ({VALID_STARTUPS_SQL}) GROUP BY mid)
WHERE DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) = DATE '2025-03-05'
"""

DAY_OF_DAU_TABLE_SQL = f"""
SELECT * FROM ({FIRST_STARTUP_PER_DAY_SQL}) WHERE log_date = DATE '2025-03-05'
"""

DAILY_DAU_SQL = f"""
SELECT log_date, count(DISTINCT mid) AS dau FROM ({VALID_STARTUPS_SQL}) GROUP BY log_date
"""

FIRST_DAYS_SQL = f"""
SELECT mid, DATE '1970-01-01' + CAST(floor(min(ts) / 86400000.0) AS INTEGER) AS first_date,
       min(ts) AS first_ts
FROM ({VALID_STARTUPS_SQL}) GROUP BY mid
"""

DAU_BY_CHANNEL_VERSION_SQL = f"""
SELECT log_date, ch, vs, count(*) AS dau FROM ({FIRST_STARTUP_PER_DAY_SQL}) GROUP BY log_date, ch, vs
"""
