"""Topic sources and sinks.

In production a topic is a Kafka topic read with ``readStream.format('kafka')``
(string records in ``value``).  The same jobs run over folders of landed files,
which is how they are backfilled and tested; both forms give a DataFrame with
a ``value`` string column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse import config
from shoppulse.sources import fs


def read_topic(spark: SparkSession, topic: str, *, bootstrap_servers: str | None = None,
               folder: str | None = None, starting_offsets: str = "latest") -> DataFrame:
    """Stream one topic's records as ``value STRING``.

    With ``bootstrap_servers`` the topic is read from Kafka (a new consumer
    starts at ``starting_offsets``; afterwards progress lives in the query's
    checkpoint).  With ``folder`` the records are the text lines landed there.
    """
    if bootstrap_servers:
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", topic)
                .option("startingOffsets", starting_offsets)
                .load()
                .select(F.col("value").cast("string").alias("value")))
    if folder is None:
        raise ValueError("give bootstrap_servers or folder")
    return spark.readStream.text(f"{folder.rstrip('/')}/topic={topic}")


def write_topics(df: DataFrame, folder: str) -> None:
    """Write ``(topic, value)`` records as unkeyed JSON text, one folder per topic.

    Folders are ``topic=<name>``; rewriting the same records replaces the same
    topic folders (dynamic partition overwrite), so a rerun does not repeat them.
    """
    (df.select("topic", "value").hint("rebalance", "topic").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic").text(folder))


def publish(records: DataFrame, folder: str, portion: int) -> None:
    """Add ``(topic, value)`` records to the topics in ``folder``, all at once.

    A portion appears whole and once: publishing it again, as a repeated batch does, adds
    nothing.  Each publisher numbers its portions upwards in a folder of its own.  Records are
    rebalanced by topic into well-sized files: readers take a number of files at a time, so
    one small file a task would cost them a batch for every few tasks.
    """
    spark, target = records.sparkSession, f"{folder}/portion={portion}"
    if fs.exists(spark, target):
        return
    unfinished = f"{folder}/_unfinished/{uuid.uuid4().hex}"
    (records.select("topic", "value").hint("rebalance", "topic")
     .write.partitionBy("topic").text(unfinished))
    fs.rename(spark, unfinished, target)


def read_published(spark: SparkSession, folder: str, checkpoint: str,
                   topics: list[str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``topic, value`` of the published topics, each record once.

    A new reader starts at the end of the topics, like a new Kafka consumer; the place is
    stored beside its ``checkpoint``.  Afterwards the checkpoint holds how far it has read.
    """
    fs.make_dir(spark, folder)
    start = f"{checkpoint}-start"
    if not fs.exists(spark, start):
        portions = [int(path.rsplit("=", 1)[1]) for path in fs.glob(spark, f"{folder}/portion=*")]
        fs.write_text(spark, start, str(max(portions, default=-1)))
    reader = spark.readStream.schema("value string, portion long, topic string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.text(folder).where(F.col("portion") > int(fs.read_text(spark, start)))
    return (records.where(F.col("topic").isin(topics)) if topics else records).select("topic", "value")


def write_topics_kafka(df: DataFrame, bootstrap_servers: str) -> None:
    """Publish ``(topic, value)`` records to Kafka without keys."""
    (df.select("topic", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def _typed_from_json(records: DataFrame, fields: list[str]) -> DataFrame:
    """``value`` JSON objects as text fields plus ``ts``; other columns pass through.

    Numbers become their digits (``7`` gives ``'7'``) and absent fields null,
    as in the log decoders.  Records that are not JSON objects get null fields.
    """
    parsed = F.try_parse_json(F.col("value"))
    cols = [F.try_variant_get(parsed, f"$.{f}", "string").alias(f) for f in fields]
    ts = F.try_variant_get(parsed, "$.ts", "bigint").alias("ts")
    passthrough = [c for c in records.columns if c not in ("value", "key", "topic")]
    return records.select(*passthrough, *cols, ts)


def decode_startup_records(records: DataFrame) -> DataFrame:
    """Startup topic records (``value`` JSON, ``topic_offset``) as typed startups."""
    return _typed_from_json(records, config.STARTUP_FIELDS)


def decode_event_records(records: DataFrame) -> DataFrame:
    """Event topic records as typed events; page and item ids as text."""
    return _typed_from_json(records, config.EVENT_FIELDS)


def read_topic_records(spark: SparkSession, topic: str, bootstrap_servers: str,
                       starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as ``(topic_offset, value)``; the offset identifies a replayed record."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
            .select(F.col("offset").alias("topic_offset"),
                    F.col("value").cast("string").alias("value")))
