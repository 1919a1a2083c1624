"""App-log jobs over landed requests (``log_lines``) and the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.sources import logs as L
from shoppulse.sources import topics
from shoppulse.sources.tables import read_table, spread
from shoppulse.session import run_dir

EVENT_COLUMNS = ["topic_offset", "type", "mid", "uid", "appid", "area", "os", "ch", "evid",
                 "pgid", "npgid", "itemid", "ts"]


def judged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed log lines, each judged valid or not (see ``sources.logs.intake``)."""
    lines = read_table(spark, base_dir, "log_lines", ["line_id", "received_ms", "body"])
    return L.intake(spread(lines))


def write_rejects(rejects: DataFrame, folder: str) -> None:
    """Append rejected lines with their reason to the rejects table (rerun-safe)."""
    rejects.write.mode("overwrite").parquet(folder)


def write_archive(routed: DataFrame, folder: str) -> None:
    """Archive stamped logs as text, one line each, partitioned by receive day.

    Dynamic partition overwrite replaces exactly the days written, so writing
    the same input again leaves the archive unchanged.  Rows are rebalanced by
    day first, so each day gets a few well-sized files.
    """
    (routed.select("log_date", "value").hint("rebalance", "log_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("log_date").text(folder))


def log_intake(spark: SparkSession, base_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Judge each landed line; invalid ones go to a rejects table with a reason."""
    verdicts = judged(spark, base_dir)
    write_rejects(L.rejects(verdicts), rejects_dir or run_dir(spark, "log-rejects"))
    return verdicts.select("line_id", "is_valid", "reason")


def log_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid logs stamped with the server receive time."""
    return L.stamp(judged(spark, base_dir))


def log_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic of each valid log."""
    return L.route(judged(spark, base_dir)).select("line_id", "topic")


def log_archive(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every stamped log by receive day and report the archived lines per day."""
    folder = folder or run_dir(spark, "log-archive")
    write_archive(L.route(judged(spark, base_dir)), folder)
    archived = spark.read.text(folder)
    return archived.groupBy("log_date").agg(F.count(F.lit(1)).alias("line_count"))


def topic_sink(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write routed, stamped logs to one folder per topic; report records per topic."""
    folder = folder or run_dir(spark, "topics")
    topics.write_topics(L.route(judged(spark, base_dir)), folder)
    written = spark.read.text(folder)
    return written.groupBy("topic").agg(F.count(F.lit(1)).alias("record_count"))


def parse_startup(spark: SparkSession, base_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Typed startup records; startups without a device are quarantined."""
    good, bad = L.decode_startups(judged(spark, base_dir))
    write_rejects(bad, rejects_dir or run_dir(spark, "startup-rejects"))
    return good


def parse_event(spark: SparkSession, base_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Typed event records; events without a device are quarantined."""
    good, bad = L.decode_events(judged(spark, base_dir))
    write_rejects(bad, rejects_dir or run_dir(spark, "event-rejects"))
    return good


def log_replay_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One event record per topic offset; re-sent copies with their own offset stay."""
    return L.once_per_offset(read_table(spark, base_dir, "event_logs", EVENT_COLUMNS))


# -- expected results as DuckDB SQL over the same tables, used by the tests ------

# Records sharing a topic offset are copies, so distinct rows are one per offset.
DISTINCT_EVENT_RECORDS_SQL = """
SELECT DISTINCT topic_offset, type, mid, uid, appid, area, os, ch, evid, pgid, npgid, itemid, ts
FROM event_logs
"""
