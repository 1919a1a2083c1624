"""Structured Streaming jobs.

Every job is ``readStream`` -> the same operators as the batch reports ->
``foreachBatch`` into sinks written per micro-batch:

* each sink writes into folders named after the batch id with dynamic
  partition overwrite, so a batch replayed after a failure rewrites exactly
  its own files and the outputs never repeat or lose rows;
* progress lives in the query's checkpoint (in the shared folder), so a
  restarted query resumes where the last committed batch ended;
* keyed outputs go to ``KeyedTable``s whose readers keep one row per key.

Late rows are handled by recomputing the keys a batch touches from stored
history, not by dropping them behind a watermark, so a row counts however
late it arrives.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.functions import text as T
from shoppulse.functions.time import DAY_MS, MINUTE_MS, utc_date
from shoppulse.operators import activity as A
from shoppulse.operators import alerts as AL
from shoppulse.operators import orders as O
from shoppulse.operators import sales as S
from shoppulse.plans import orders as PO
from shoppulse.plans.keyed_table import NULL_PARTITION, KeyedTable, batch_name
from shoppulse.sources import changes as C
from shoppulse.sources import fs
from shoppulse.sources import logs as L

BatchFn = Callable[[DataFrame, int], None]

LOG = logging.getLogger(__name__)


def start(stream: DataFrame, on_batch: BatchFn, checkpoint: str, name: str | None = None,
          trigger: dict | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its checkpoint.

    ``trigger`` defaults to a 5-second processing-time trigger; pass
    ``{"availableNow": True}`` to drain what is there (backfills, tests).
    """
    writer = (stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "5 seconds"})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def write_batch_folder(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet",
                        partition_cols: tuple[str, ...] = ()) -> None:
    out = df.withColumn("batch", F.lit(batch_name(batch_id)))
    out = out.hint("rebalance", *partition_cols) if partition_cols else out
    writer = (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_cols, "batch"))
    if fmt == "text":
        writer.text(folder)
    else:
        writer.parquet(folder)


# -- app logs ------------------------------------------------------------------

def logs_writer(archive_dir: str, topics_dir: str, rejects_dir: str, routed_dir: str) -> BatchFn:
    """Stamp, archive, route and quarantine one batch of landed log lines."""
    def on_batch(lines: DataFrame, batch_id: int) -> None:
        judged = L.intake(lines).persist()
        try:
            routed = L.route(judged).persist()
            write_batch_folder(routed.select("log_date", "value"), archive_dir, batch_id,
                                "text", ("log_date",))
            write_batch_folder(routed.select("topic", "value"), topics_dir, batch_id,
                                "text", ("topic",))
            write_batch_folder(L.rejects(judged), rejects_dir, batch_id)
            write_batch_folder(routed, routed_dir, batch_id)
            routed.unpersist()
        finally:
            judged.unpersist()
    return on_batch


# -- change feed -------------------------------------------------------------

def _append_new(rows: DataFrame, folder: str, batch_id: int, day: str, keys: list[str]) -> None:
    """Append the rows whose keys no other batch has stored for the same day.

    Equal keys always share their day, so only the days of the batch are read, however
    late its rows are.  A replayed batch does not count its own earlier attempt.
    """
    spark = rows.sparkSession
    rows = rows.dropDuplicates(keys).persist()
    try:
        days = [row[day] for row in rows.select(day).distinct().collect()]
        names = ",".join(NULL_PARTITION if value is None else str(value) for value in days)
        folders = fs.glob(spark, f"{folder}/{day}={{{names}}}/batch=*") if days else []
        folders = [path for path in folders if not path.endswith(f"batch={batch_name(batch_id)}")]
        if folders:
            stored = (spark.read.schema(rows.schema).option("basePath", folder).parquet(*folders))
            new = rows.join(stored.select(keys), keys, "left_anti")
        else:
            new = rows
        write_batch_folder(new, folder, batch_id, partition_cols=(day,))
    finally:
        rows.unpersist()


def cdc_writer(topic_dir: str) -> BatchFn:
    """One JSON record per inserted order row, to the new-order topic folder.

    Entries fetched again are recognized by their id among those executed on the same day.
    """
    def on_batch(entries: DataFrame, batch_id: int) -> None:
        out = C.order_inserts(entries, ("executed_ms",)).select(
            "entry_id", "row_index", C.image_field("id").alias("id"),
            C.image_json().alias("value"), utc_date("executed_ms").alias("executed_date"))
        _append_new(out, topic_dir, batch_id, "executed_date", ["entry_id", "row_index"])
    return on_batch


# -- daily active devices ----------------------------------------------------

def dau_writer(table: KeyedTable, skip_seen: bool = False) -> BatchFn:
    """Upsert a batch's earliest startup per (log_date, mid) into the DAU table.

    The table remembers the devices seen per day: its reader keeps the
    earliest row per key, and compaction folds closed days.  Each batch writes
    only its own reduced rows, so a batch costs what its input costs.  With
    ``skip_seen`` the batch is also checked against the stored rows of its
    days and only rows that beat them are written; that keeps the table
    smaller but reads whole days per batch, which suits small deployments
    only.  Stored rows are never read from the batch's own earlier attempt, so
    a replay writes the same rows again.  The startups in and rows written
    per batch are counted in the same pass (``observe``) and logged.
    """
    def on_batch(startups: DataFrame, batch_id: int) -> None:
        arrived, kept = Observation(), Observation()
        counted = startups.observe(arrived, F.count(F.lit(1)).alias("startups"))
        reduced = A.first_startup_per_day(counted).persist()
        try:
            rows = reduced
            if skip_seen and table.exists():
                days = [r["log_date"].isoformat()
                        for r in reduced.select("log_date").distinct().collect()]
                stored = (table.read(days, exclude_batch=batch_id)
                          .select("log_date", "mid", F.col("ts").alias("stored_ts")))
                rows = (reduced.join(stored, ["log_date", "mid"], "left")
                        .where(F.col("stored_ts").isNull() | (F.col("ts") < F.col("stored_ts")))
                        .drop("stored_ts"))
            # One row per (log_date, mid) already: no second reduction.
            table.write_batch(rows.observe(kept, F.count(F.lit(1)).alias("rows")), batch_id,
                              reduce=False)
            LOG.info("DAU batch %s: %s startups in, %s rows written", batch_id,
                     arrived.get.get("startups"), kept.get.get("rows"))
        finally:
            reduced.unpersist()
    return on_batch


def dau_dedup_writer(folder: str) -> BatchFn:
    """Append each ``(log_date, mid)`` once, as soon as it is first seen, however late."""
    def on_batch(startups: DataFrame, batch_id: int) -> None:
        rows = A.with_day_hour(A.valid_startups(startups)).select(
            "log_date", "mid", "uid", "ts", "log_hour")
        _append_new(rows, folder, batch_id, "log_date", ["log_date", "mid"])
    return on_batch


def new_devices_writer(table: KeyedTable) -> BatchFn:
    """Upsert each device's earliest startup of the batch; earlier ones win on read."""
    def on_batch(startups: DataFrame, batch_id: int) -> None:
        firsts = A.first_days(startups).select("mid", "first_date", "first_ts")
        table.write_batch(firsts, batch_id, reduce=False)
    return on_batch


def new_devices_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, keys=["mid"], order_cols=["first_ts"], keep="first")


# -- orders --------------------------------------------------------------------

def orders_writer(table: KeyedTable, rejects_dir: str) -> BatchFn:
    """Store a batch of new orders, upserted by id; unreadable create_time to rejects."""
    def on_batch(entries: DataFrame, batch_id: int) -> None:
        rejects = PO.store_orders(table, entries, batch_id)
        write_batch_folder(rejects, rejects_dir, batch_id)
    return on_batch


def order_totals_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, keys=["create_date", "create_hour"], order_cols=["batch_seq"],
                      keep="last", tombstone_col="empty")


def whole_days(hourly: DataFrame, days: list[str], day_col: str, hour_col: str) -> DataFrame:
    """``hourly`` with a row for each hour of ``days``; ``empty`` marks those it lacks.

    Written over earlier figures, such rows also clear hours that have lost all they had.
    """
    spark = hourly.sparkSession
    hours = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias(hour_col))
    grid = hours.select(F.explode(F.lit(days).cast("array<date>")).alias(day_col), hour_col)
    return (grid.join(hourly.withColumn("empty", F.lit(False)), [day_col, hour_col], "left")
            .withColumn("empty", F.col("empty").isNull()))


def hourly_orders(orders: KeyedTable, days: list[str]) -> DataFrame:
    """Order count and amount of each hour of ``days`` in which an order was created."""
    return orders.read(days).groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast("decimal(16,2)").alias("order_amount"))


def order_totals_writer(orders: KeyedTable, totals: KeyedTable) -> BatchFn:
    """Store new orders, then recompute the totals of the days the batch touched.

    Only these days are read from the order table.  An order that moves to another day
    touches both.
    """
    def on_batch(entries: DataFrame, batch_id: int) -> None:
        PO.store_orders(orders, entries, batch_id)
        days = [day for day in orders.batch_partitions(batch_id) if day]
        if days:
            sums = whole_days(hourly_orders(orders, days), days, "create_date", "create_hour")
            totals.write_batch(sums.withColumn("batch_seq", F.lit(batch_id).cast("long")),
                               batch_id, reduce=False)
    return on_batch


# -- alerts --------------------------------------------------------------------

def alert_store(spark: SparkSession, root: str) -> KeyedTable:
    """Alerts keyed by id; the latest recomputation wins, tombstones included."""
    return KeyedTable(spark, root, keys=["alert_id"], order_cols=["batch_seq"], keep="last",
                      partition_col="alert_date")


def event_store(spark: SparkSession, root: str) -> KeyedTable:
    """Every event, by UTC event day and sorted by time inside each file.

    A recomputation reads only the days it needs and prunes row groups with a
    pushed ``ts`` range.
    """
    return KeyedTable(spark, root, keys=["topic_offset"], order_cols=[], keep="first",
                      partition_col="event_date", sort_within=["ts"])


def alerts_writer(events_table: KeyedTable, alerts_table: KeyedTable,
                  size_ms: int = 300_000, slide_ms: int = 5_000,
                  min_accounts: int = 3) -> BatchFn:
    """Recompute the alerts of every device and span of time a batch of events touches.

    The batch is stored first; then all windows that start in a touched span
    (see ``operators.alerts``) are rebuilt from the stored events of the days
    involved only, so late events and late clicks (which cancel a window) are
    applied exactly.  An alert stored for such a span before that is no longer
    found is hidden by a tombstone; nothing is written where there was none.
    """
    if size_ms % MINUTE_MS:
        raise ValueError("the window must be whole minutes, so that no alert has windows in two spans")

    def on_batch(events: DataFrame, batch_id: int) -> None:
        rows = (AL.valid_events(events)
                .select("topic_offset", "mid", "uid", "evid", "itemid", "ts")
                .withColumn("event_date", utc_date("ts")))
        events_table.write_batch(rows, batch_id, reduce=False)
        span = rows.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
        if span["lo"] is None:
            return
        touched = AL.deal_spans(rows, size_ms).select("mid", "span").distinct().persist()
        # From the first touched span to the end of the windows that start in the last one.
        first = (span["lo"] // size_ms - 1) * size_ms
        end = (span["hi"] // size_ms + 2) * size_ms
        history = (events_table.stored(_days(first, end - 1))
                   .where((F.col("ts") >= F.lit(first)) & (F.col("ts") < F.lit(end))))
        # The alerts feed both the output and the tombstone test: compute them once.
        alerts = AL.per_minute(AL.flagged_windows(
            history, size_ms, slide_ms, min_accounts, spans=touched, last_of_minute=True)).persist()
        try:
            out = alerts.withColumn("is_alert", F.lit(True))
            if alerts_table.exists():
                before = (alerts_table.stored(_days(first, end + size_ms), exclude_batch=batch_id)
                          .where("is_alert")
                          .withColumn("span", F.floor((F.col("ts") - F.lit(size_ms)) / F.lit(size_ms)))
                          .select("alert_id", "alert_date", "mid", "span").distinct())
                gone = (before.join(touched, ["mid", "span"], "left_semi").drop("span")
                        .join(alerts.select("alert_id"), "alert_id", "left_anti"))
                out = out.unionByName(gone.withColumn("is_alert", F.lit(False)),
                                      allowMissingColumns=True)
            alerts_table.write_batch(out.withColumn("batch_seq", F.lit(batch_id).cast("long")),
                                     batch_id, reduce=False)
        finally:
            alerts.unpersist()
            touched.unpersist()
    return on_batch


def _days(first_ms: int, last_ms: int) -> list[str]:
    """UTC days from the one holding ``first_ms`` to the one holding ``last_ms``."""
    first, last = first_ms // DAY_MS, last_ms // DAY_MS
    epoch = dt.date(1970, 1, 1)
    return [(epoch + dt.timedelta(days=d)).isoformat() for d in range(first, last + 1)]


def read_alerts(alerts_table: KeyedTable) -> DataFrame:
    """Live alerts: the latest recomputation per id, tombstones dropped."""
    return (alerts_table.read().where(F.col("is_alert"))
            .select("alert_id", "alert_date", "mid", "uids", "item_ids", "events", "ts"))


# -- sale detail -----------------------------------------------------------------

ORDER_VERSION = ("entry_id", "row_index")  # of two inserts of an order, the greater is later
LINE_TYPES = {"detail_id": "long", "order_id": "long", "sku_id": "long", "sku_name": "string",
              "order_price": "decimal(10,2)", "sku_num": "long"}


def sale_detail_table(spark: SparkSession, root: str) -> KeyedTable:
    """Sale detail keyed by order line; the latest insert of its order wins, on any day."""
    return KeyedTable(spark, root, keys=["order_detail_id"], order_cols=list(ORDER_VERSION),
                      keep="last", partition_col="dt")


def _key_range(df: DataFrame, column: str) -> tuple[int, int] | None:
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return None if bounds["lo"] is None else (bounds["lo"], bounds["hi"])


def lines_writer(lines_store: str, heads_store: KeyedTable, detail: KeyedTable,
                 users: DataFrame, skus: DataFrame) -> BatchFn:
    """Store a batch of order lines, then join it to the orders stored so far.

    Each side writes its own rows before it reads the other side, so a line
    and its order meet in whichever batch comes second, in either order.  Both
    stores keep their files sorted by order id, and each side reads only the
    id range of the batch, so Parquet statistics skip the rest.
    """
    def on_batch(lines: DataFrame, batch_id: int) -> None:
        lines = lines.select(*[F.col(name).cast(kind) for name, kind in LINE_TYPES.items()])
        write_batch_folder(lines.sortWithinPartitions("order_id"), lines_store, batch_id)
        span = _key_range(lines, "order_id")
        if heads_store.exists() and span:
            in_range = F.col("order_key").between(span[0], span[1])
            heads = heads_store.read(where=in_range).drop("order_key")
            rows = S.sale_detail(lines, heads, users, skus, ORDER_VERSION)
            detail.write_batch(rows, f"l{batch_id:012d}")
    return on_batch


def heads_writer(lines_store: str, heads_store: KeyedTable, detail: KeyedTable,
                 users: DataFrame, skus: DataFrame, spark: SparkSession) -> BatchFn:
    """Store a batch of new-order heads, then join them to the lines stored so far."""
    def on_batch(entries: DataFrame, batch_id: int) -> None:
        heads = (C.order_inserts(entries).withColumn("id", C.image_field("id"))
                 .where(F.col("id").isNotNull()))
        heads = heads.select(
            "id", "entry_id", "row_index", C.image_field("user_id").alias("user_id"),
            C.image_field("province_id").alias("province_id"),
            T.create_date(C.image_field("create_time")).alias("dt"),
            F.col("id").try_cast("long").alias("order_key")).persist()
        try:
            heads_store.write_batch(heads, batch_id)
            span = _key_range(heads, "order_key")
            if fs.exists(spark, lines_store) and span:
                lines = (spark.read.schema(", ".join(map(" ".join, LINE_TYPES.items())))
                         .parquet(lines_store)
                         .where(F.col("order_id").between(span[0], span[1])))
                current = (heads_store.read(where=F.col("order_key").between(span[0], span[1]))
                           .join(heads.select("id"), "id", "left_semi"))
                rows = S.sale_detail(lines, current.drop("order_key"), users, skus,
                                     ORDER_VERSION)
                detail.write_batch(rows, f"o{batch_id:012d}")
        finally:
            heads.unpersist()
    return on_batch


def order_heads_table(spark: SparkSession, root: str) -> KeyedTable:
    """New-order heads keyed by id; the latest insert wins; files sorted by numeric id."""
    return KeyedTable(spark, root, keys=["id"], order_cols=["entry_id", "row_index"],
                      keep="last", sort_within=["order_key"])
