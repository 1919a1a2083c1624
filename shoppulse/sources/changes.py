"""Database change feed: scope, route and fan out decoded change entries.

An entry is ``(entry_id, log_file, database, table_name, entry_type, op,
executed_ms, rows)`` with ``rows`` an ``ARRAY<MAP<STRING,STRING>>`` of
after-images.  An entry fetched twice repeats with the same ``entry_id``;
every step here is keyed so that such copies collapse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse import config


def distinct_entries(changes: DataFrame) -> DataFrame:
    """One row per ``entry_id`` (a re-fetched entry is an exact copy)."""
    return changes.dropDuplicates(["entry_id"])


def row_count() -> Column:
    """Number of changed rows of an entry (0 for a transaction marker)."""
    return F.coalesce(F.size(F.col("rows")), F.lit(0)).cast("int")


def in_scope(database: str = config.SHOP_DATABASE) -> Column:
    """Row-change entries of the subscribed database."""
    return ((F.col("database") == F.lit(database))
            & (F.col("entry_type") == F.lit(config.ROW_CHANGE_ENTRY)))


def is_order_insert() -> Column:
    """Row inserts into the order table."""
    return (in_scope() & (F.col("table_name") == F.lit(config.ORDER_TABLE))
            & (F.col("op") == F.lit("INSERT")))


def route_topic(routes: dict[tuple[str, str], str] | None = None) -> Column:
    """Topic of an in-scope entry from a ``(table, op) -> topic`` mapping; null drops it."""
    routes = routes or {(config.ORDER_TABLE, "INSERT"): config.NEW_ORDER_TOPIC}
    expr = None
    for (table, op), name in routes.items():
        cond = (F.col("table_name") == F.lit(table)) & (F.col("op") == F.lit(op))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def fan_out(entries: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per changed row: ``entry_id, row_index, table_name, op, image``.

    ``image`` is the row's map of column to text; ``posexplode`` keeps the
    0-based position so later steps can order changes inside an entry.  Entry
    columns named in ``also`` are kept.
    """
    return entries.select(
        "entry_id", "table_name", "op", *also,
        F.posexplode("rows").alias("row_index", "image"),
    ).withColumn("row_index", F.col("row_index").cast("int"))


def image_json(image: Column | str = "image") -> Column:
    """A row image as a JSON object of column to text; empty strings are kept."""
    col = F.col(image) if isinstance(image, str) else image
    return F.to_json(col)


def image_field(name: str, image: str = "image") -> Column:
    """One column of a row image (null when absent)."""
    return F.try_element_at(F.col(image), F.lit(name))


def order_inserts(changes: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Rows inserted into ``shop.order_info``, one per (entry_id, row_index).

    Copies of a re-fetched entry are identical rows; they are removed by the
    keyed steps that follow, not by a separate shuffle here.
    """
    return fan_out(changes.where(is_order_insert()), also)


def latest_per_order(rows: DataFrame) -> DataFrame:
    """Keep, per order id, the image of its latest ``(entry_id, row_index)``.

    One hash-partitioned aggregate does both the copy removal and the
    latest-wins choice, with map-side partial aggregation.  Images without an
    id are dropped.
    """
    keyed = rows.withColumn("id", image_field("id")).where(F.col("id").isNotNull())
    winner = F.max_by(F.struct("entry_id", "row_index", "image"),
                      F.struct("entry_id", "row_index"))
    return (keyed.groupBy("id").agg(winner.alias("w"))
            .select("id", "w.entry_id", "w.row_index", "w.image"))


ORDER_RECORD = "entry_id long, row_index int, image map<string,string>"


def order_record() -> Column:
    """The topic record of an inserted order: its place in the feed and its row image."""
    return F.format_string('{"entry_id":%d,"row_index":%d,"image":%s}', "entry_id", "row_index",
                           "value")


def decode_order_records(records: DataFrame) -> DataFrame:
    """New-order topic records (``value``) as ``entry_id, row_index, image``."""
    return records.select(F.from_json("value", ORDER_RECORD).alias("r")).select("r.*")
