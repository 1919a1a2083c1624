"""Orders from the change feed: decode, date, mask, merge and report.

New orders are the rows inserted into ``shop.order_info``.  A re-fetched
entry repeats under the same ``entry_id``; if an order id still repeats, its
latest ``(entry_id, row_index)`` wins.  Both are settled by one aggregate keyed
by order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse import config
from shoppulse.functions import text as T
from shoppulse.functions.time import checked_day
from shoppulse.sources import changes as C


def new_orders(changes: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Latest inserted image per order id: ``id, entry_id, row_index, image``.

    With ``fields`` the image is trimmed to those columns before the shuffle,
    so only what a report reads is moved.
    """
    rows = C.order_inserts(changes)
    if fields:
        keep = F.array(*[F.lit(f) for f in dict.fromkeys(["id", *fields])])
        rows = rows.withColumn("image", F.map_filter("image", lambda k, _: F.array_contains(keep, k)))
    return C.latest_per_order(rows)


def decode(orders: DataFrame) -> DataFrame:
    """The 18 order columns as text, then ``total_amount`` as DECIMAL(16,2)."""
    cols = [C.image_field(c).alias(c) for c in config.ORDER_COLUMNS]
    typed = orders.select("entry_id", "row_index", *cols)
    return typed.withColumn("total_amount", T.amount(F.col("total_amount")))


def enrich(decoded: DataFrame) -> DataFrame:
    """Add ``create_date``, ``create_hour`` and mask ``consignee_tel``.

    Date and hour are read from the create_time text as written, with no
    zone shift; other forms give null.  Only the phone is masked.
    """
    return (decoded
            .withColumn("create_date", T.create_date(F.col("create_time")))
            .withColumn("create_hour", T.create_hour(F.col("create_time")))
            .withColumn("consignee_tel", T.mask_phone(F.col("consignee_tel"))))


def enriched_orders(changes: DataFrame) -> DataFrame:
    """New orders, one per id, decoded and enriched (all 20 output columns)."""
    return enrich(decode(new_orders(changes)))


def dated_orders(changes: DataFrame) -> DataFrame:
    """``(id, create_date, create_hour, total_amount)`` of orders with a valid create_time."""
    orders = new_orders(changes, ["create_time", "total_amount"]).select(
        "id",
        C.image_field("create_time").alias("create_time"),
        T.amount(C.image_field("total_amount")).alias("total_amount"))
    return (orders.where(T.create_time_valid(F.col("create_time")))
            .select("id", T.create_date(F.col("create_time")).alias("create_date"),
                    T.create_hour(F.col("create_time")).alias("create_hour"),
                    "total_amount"))


def timed_orders(changes: DataFrame) -> DataFrame:
    """``(id, user_id, create_date, ts, total_amount)`` of orders with a valid create_time."""
    created = C.image_field("create_time")
    return (new_orders(changes, ["create_time", "total_amount", "user_id"])
            .where(T.create_time_valid(created))
            .select("id", C.image_field("user_id").alias("user_id"),
                    T.create_date(created).alias("create_date"), T.create_ms(created).alias("ts"),
                    T.amount(C.image_field("total_amount")).alias("total_amount")))


def on_day(dated: DataFrame, day: str) -> DataFrame:
    """Orders created on ``day`` (an unreadable day raises ``ValueError``)."""
    return dated.where(F.col("create_date") == F.lit(checked_day(day)).cast("date"))


def amount_total(dated: DataFrame, day: str) -> DataFrame:
    """One row ``order_amount``: summed non-null amounts on ``day`` (null if none)."""
    return on_day(dated, day).agg(F.sum("total_amount").cast("decimal(16,2)").alias("order_amount"))


def amount_hourly(dated: DataFrame, day: str) -> DataFrame:
    """``(create_hour, order_amount)`` for hours with an order on ``day``."""
    return (on_day(dated, day).groupBy("create_hour")
            .agg(F.sum("total_amount").cast("decimal(16,2)").alias("order_amount")))


def first_order_flags(changes: DataFrame) -> DataFrame:
    """``(id, user_id, is_first)``: the buyer's earliest order is flagged.

    Earliest is by create_time, ties by the smaller numeric id.  The per-buyer
    minimum is a partial aggregate; joining it back is skew-safe because the
    minimum side has one row per buyer and adaptive execution splits a hot
    buyer's partition of orders.
    """
    orders = new_orders(changes, ["user_id", "create_time"]).select(
        "id", C.image_field("user_id").alias("user_id"),
        C.image_field("create_time").alias("create_time"))
    orders = orders.where(T.create_time_valid(F.col("create_time"))
                          & F.col("user_id").isNotNull() & (F.col("user_id") != F.lit("")))
    rank_key = F.struct(F.col("create_time"), F.col("id").try_cast("decimal(38,0)").alias("n"),
                        F.col("id").alias("id"))
    firsts = (orders.groupBy("user_id").agg(F.min(rank_key).alias("k"))
              .select("user_id", F.col("k.id").alias("first_id")))
    return (orders.join(firsts, "user_id")
            .select("id", "user_id", (F.col("id") == F.col("first_id")).alias("is_first")))


def change_log(changes: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Every row change of ``shop.order_info``: ``id, entry_id, row_index, op, image``.

    Entry columns named in ``also`` are kept.
    """
    rows = C.fan_out(changes.where(C.in_scope()
                                   & (F.col("table_name") == F.lit(config.ORDER_TABLE))), also)
    return rows.withColumn("id", C.image_field("id")).where(F.col("id").isNotNull())


def latest_change(log: DataFrame) -> DataFrame:
    """The last change per order id in ``(entry_id, row_index)`` order.

    A delete stays as a tombstone (``op = 'DELETE'``) so that re-applying an
    older insert cannot bring the order back; readers drop tombstones.
    """
    winner = F.max_by(F.struct("entry_id", "row_index", "op", "image"),
                      F.struct("entry_id", "row_index"))
    return (log.groupBy("id").agg(winner.alias("w"))
            .select("id", "w.entry_id", "w.row_index", "w.op", "w.image"))


def status_periods(changes: DataFrame) -> DataFrame:
    """Unbroken periods in which an order has one status, from its changes in feed order.

    ``changes`` holds ``id, entry_id, row_index, op, order_status, executed_ms``.  A delete ends
    the order's period; a later change starts a new one.
    """
    by_order = Window.partitionBy("id").orderBy("entry_id", "row_index")
    state = F.struct((F.col("op") != F.lit("DELETE")).alias("exists"),
                     F.when(F.col("op") != F.lit("DELETE"), F.col("order_status")).alias("status"))
    turns = (changes.withColumn("state", state)
             .withColumn("before", F.lag("state").over(by_order))
             .where(~F.col("state").eqNullSafe(F.col("before")))
             .withColumn("until_ms", F.lead("executed_ms").over(by_order)))
    return turns.where("state.exists").select(
        "id", F.row_number().over(by_order).alias("period"), "order_status",
        F.timestamp_millis("executed_ms").alias("valid_from"),
        F.timestamp_millis("until_ms").alias("valid_to"))
