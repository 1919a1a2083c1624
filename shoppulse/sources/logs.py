"""App-log intake: validate, stamp, route and decode raw log requests.

Input rows are landed requests ``(line_id, received_ms, remote_addr, body)``.
The body is parsed once into a VARIANT; every later step reads from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse import config
from shoppulse.functions import json as J
from shoppulse.functions.time import utc_date


def intake(lines: DataFrame) -> DataFrame:
    """Judge every line: ``v`` (the parsed object or null), ``is_valid``, ``reason``.

    A line is valid when its whole body is one JSON object.  Repeated bodies
    under other line ids are judged alike and kept.  Of a name that an object repeats, the
    last value counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (lines
            .withColumn("v", J.parse_body(F.col("body")))
            .withColumn("is_valid", F.col("v").isNotNull())
            .withColumn("reason", F.when(F.col("v").isNull(),
                                         F.coalesce(J.reject_reason(F.col("body")),
                                                    F.lit("not a JSON object")))))


def valid(judged: DataFrame) -> DataFrame:
    """Lines whose body is one JSON object."""
    return judged.where(F.col("is_valid"))


def rejects(judged: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, with the raw body and a reason."""
    return (judged.where(~F.col("is_valid"))
            .select("line_id", "received_ms", F.col("body").alias("value"), "reason"))


def stamped_value(received_ms: Column | str = "received_ms") -> Column:
    """The body with its top-level ``ts`` set to the receive time (a JSON number)."""
    ms = F.col(received_ms) if isinstance(received_ms, str) else received_ms
    return J.stamp_text(F.col("body"), F.col("v"), "ts", ms)


def topic(startup_topic: str = config.STARTUP_TOPIC,
          event_topic: str = config.EVENT_TOPIC) -> Column:
    """Topic of a valid log: startup only when ``type`` is exactly the text 'startup'.

    Case and blanks matter, and a missing or null type goes to events.
    """
    type_text = J.field_text(F.col("v"), "type")
    return F.when(F.coalesce(type_text == F.lit("startup"), F.lit(False)),
                  F.lit(startup_topic)).otherwise(F.lit(event_topic))


def stamp(judged: DataFrame) -> DataFrame:
    """Valid lines as ``(line_id, ts, value)``: ts is the receive time."""
    return valid(judged).select(
        "line_id", F.col("received_ms").alias("ts"), stamped_value().alias("value"))


def route(judged: DataFrame) -> DataFrame:
    """Valid lines with their topic, receive day and stamped value."""
    return valid(judged).select(
        "line_id", topic().alias("topic"), utc_date("received_ms").alias("log_date"),
        stamped_value().alias("value"))


def _decode(judged: DataFrame, fields: list[str], startup: bool) -> DataFrame:
    is_startup = topic() == F.lit(config.STARTUP_TOPIC)
    rows = valid(judged).where(is_startup if startup else ~is_startup)
    # Read as text from the raw body, so numbers keep all their digits.
    read = F.from_json("body", ", ".join(f"`{f}` string" for f in fields))
    return rows.withColumn("read", read).select(
        "line_id", *[J.exact_text(F.col("body"), f, F.col(f"read.{f}")).alias(f) for f in fields], F.col("received_ms").alias("ts"), "body")


def _split_on_mid(decoded: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    has_mid = F.coalesce(F.col("mid") != F.lit(""), F.lit(False))
    good = decoded.where(has_mid).select("line_id", *fields, "ts")
    bad = (decoded.where(~has_mid)
           .select("line_id", F.col("ts").alias("received_ms"), F.col("body").alias("value"),
                   F.lit("missing mid").alias("reason")))
    return good, bad


def decode_startups(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed startup records and the startups rejected for lacking a device.

    Fields are text as sent (a JSON number becomes its digits); ``ts`` is the
    server receive time.  Unknown fields are ignored.
    """
    return _split_on_mid(_decode(judged, config.STARTUP_FIELDS, True), config.STARTUP_FIELDS)


def decode_events(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed event records (page and item ids as text) and rejected events."""
    return _split_on_mid(_decode(judged, config.EVENT_FIELDS, False), config.EVENT_FIELDS)


def once_per_offset(records: DataFrame) -> DataFrame:
    """One of the records that share a ``topic_offset``.

    Whole records are sorted to find copies.  They are dealt out by offset first, so a task
    sorts a partition of bounded size, not all that its part of a compressed file unpacks to.
    """
    return records.repartition("topic_offset").dropDuplicates(["topic_offset"])
