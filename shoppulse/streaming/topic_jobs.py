"""Jobs chained through topics: what one publishes, the next reads back.

Each stage stores its own progress, so any of them can stop and go on later without losing
or repeating a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse import config
from shoppulse.functions.time import utc_date
from shoppulse.operators import activity as A
from shoppulse.plans import orders as PO
from shoppulse.plans.keyed_table import KeyedTable, batch_name
from shoppulse.sources import changes as C
from shoppulse.sources import fs
from shoppulse.sources import logs as L
from shoppulse.sources import topics
from shoppulse.streaming.jobs import (BatchFn, cdc_writer, hourly_orders, whole_days,
                                      write_batch_folder)


def log_publisher(topic_dir: str, rejects_dir: str) -> BatchFn:
    """Publish each batch of landed log lines to the startup and event topics."""
    def on_batch(lines: DataFrame, batch_id: int) -> None:
        judged = L.intake(lines)
        topics.publish(L.route(judged), topic_dir, batch_id)
        write_batch_folder(L.rejects(judged), rejects_dir, batch_id)
    return on_batch


def order_publisher(sent_dir: str, topic_dir: str) -> BatchFn:
    """Publish each row inserted into the order table to the new-order topic.

    ``sent_dir`` keeps what has been sent, so entries fetched again are not published again.
    """
    store = cdc_writer(sent_dir)

    def on_batch(entries: DataFrame, batch_id: int) -> None:
        store(entries, batch_id)
        sent = read_batch(entries.sparkSession, sent_dir, batch_id,
                          "entry_id long, row_index int, value string")
        topics.publish(sent.select(F.lit(config.NEW_ORDER_TOPIC).alias("topic"),
                                   C.order_record().alias("value")), topic_dir, batch_id)
    return on_batch


def read_batch(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """The rows that one batch has appended to a folder partitioned by day."""
    paths = fs.glob(spark, f"{folder}/*/batch={batch_name(batch_id)}")
    return (spark.read.schema(schema).parquet(*paths) if paths
            else spark.createDataFrame([], schema))


def record_writer(folder: str) -> BatchFn:
    """Keep the records of log topics as ``topic, ts, value``, each exactly once."""
    def on_batch(records: DataFrame, batch_id: int) -> None:
        ts = F.get_json_object("value", "$.ts").cast("long")
        write_batch_folder(records.select("topic", ts.alias("ts"), "value"), folder, batch_id)
    return on_batch


def topic_orders_writer(orders: KeyedTable, rejects_dir: str) -> BatchFn:
    """Upsert the orders of new-order records; those that cannot be stored go to rejects."""
    def on_batch(records: DataFrame, batch_id: int) -> None:
        rejects = PO.store_order_rows(orders, C.decode_order_records(records), batch_id)
        write_batch_folder(rejects, rejects_dir, batch_id)
    return on_batch


# -- dashboard -------------------------------------------------------------------

def dashboard_table(spark: SparkSession, root: str) -> KeyedTable:
    """Hourly figures by their source, startups or orders; the latest batch wins."""
    return KeyedTable(spark, root, keys=["log_date", "log_hour", "source"],
                      order_cols=["batch_seq"], keep="last", tombstone_col="empty")


def _show(board: KeyedTable, hourly: DataFrame, days: list[str], source: str, batch_id: int) -> None:
    rows = whole_days(hourly, days, "log_date", "log_hour").select(
        "log_date", "log_hour", F.lit(source).alias("source"), "active_devices", "new_devices",
        "order_amount", "empty", F.lit(batch_id).cast("long").alias("batch_seq"))
    board.write_batch(rows, f"{source}-{batch_id:012d}", reduce=False)


def device_figures_writer(dau: KeyedTable, devices: KeyedTable, board: KeyedTable) -> BatchFn:
    """Count active and new devices of the days that a batch of startup records touches.

    A late startup can make another day a device's first; that day is then counted anew too.
    """
    def on_batch(records: DataFrame, batch_id: int) -> None:
        lines = records.select(F.lit(0).alias("line_id"), F.col("value").alias("body"),
                               F.get_json_object("value", "$.ts").cast("long").alias("received_ms"))
        startups, _ = L.decode_startups(L.intake(lines))
        daily = A.first_startup_per_day(startups).persist()
        try:
            dau.write_batch(daily, batch_id, reduce=False)
            days = set(dau.batch_partitions(batch_id))
            if not days:
                return
            firsts = daily.groupBy("mid").agg(F.min("ts").alias("first_ts"))
            if devices.exists():
                known = devices.read(exclude_batch=batch_id).withColumnRenamed("first_ts", "known_ts")
                moved = (firsts.join(known, "mid").where("first_ts < known_ts")
                         .select(utc_date("known_ts").cast("string")).distinct())
                days |= {row[0] for row in moved.collect()}
            devices.write_batch(firsts, batch_id, reduce=False)
            hourly = (dau.read(sorted(days)).join(devices.read(), "mid")
                      .groupBy("log_date", "log_hour")
                      .agg(F.count(F.lit(1)).alias("active_devices"),
                           F.count_if(F.col("ts") == F.col("first_ts")).alias("new_devices"))
                      .withColumn("order_amount", F.lit(None).cast("decimal(16,2)")))
            _show(board, hourly, sorted(days), "startups", batch_id)
        finally:
            daily.unpersist()
    return on_batch


def order_figures_writer(orders: KeyedTable, board: KeyedTable) -> BatchFn:
    """Sum the orders of the days that a batch of new-order records touches."""
    def on_batch(records: DataFrame, batch_id: int) -> None:
        PO.store_order_rows(orders, C.decode_order_records(records), batch_id)
        days = sorted(day for day in orders.batch_partitions(batch_id) if day)
        if days:
            hourly = hourly_orders(orders, days).select(
                F.col("create_date").alias("log_date"), F.col("create_hour").alias("log_hour"),
                F.lit(None).cast("long").alias("active_devices"),
                F.lit(None).cast("long").alias("new_devices"), "order_amount")
            _show(board, hourly, days, "orders", batch_id)
    return on_batch


def read_dashboard(board: KeyedTable) -> DataFrame:
    """``log_date, log_hour`` with active and new devices and the order amount."""
    def total(name: str, kind: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    return board.read().groupBy("log_date", "log_hour").agg(
        total("active_devices", "long"), total("new_devices", "long"),
        total("order_amount", "decimal(38,2)"))
