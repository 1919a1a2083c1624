"""Change-feed jobs over ``order_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.sources import changes as C
from shoppulse.sources.tables import read_table


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decoded change feed."""
    return read_table(spark, base_dir, "order_changes")


def cdc_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each entry once, with its scope fields and number of changed rows."""
    rows = read_table(spark, base_dir, "order_changes",
                      ["entry_id", "database", "table_name", "entry_type", "op",
                       "executed_ms", "rows"])
    return C.distinct_entries(rows.select(
        "entry_id", "database", "table_name", "entry_type", "op",
        C.row_count().alias("row_count"), "executed_ms"))


def cdc_row_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-change entries of the subscribed database only."""
    rows = feed(spark, base_dir).where(C.in_scope())
    return C.distinct_entries(rows.select("entry_id", "table_name", "op",
                                          C.row_count().alias("row_count")))


def cdc_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-scope entries with a topic; entries without a route are dropped."""
    rows = feed(spark, base_dir).where(C.in_scope())
    routed = rows.select("entry_id", C.route_topic().alias("topic"),
                         C.row_count().alias("row_count")).where(F.col("topic").isNotNull())
    return C.distinct_entries(routed)


def cdc_after_image(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per changed row of an in-scope entry, its after-image as JSON."""
    entries = feed(spark, base_dir).where(C.in_scope())
    rows = C.fan_out(entries)
    return (rows.select("entry_id", "row_index", "table_name", "op",
                        C.image_json().alias("image"))
            .dropDuplicates(["entry_id", "row_index"]))


# -- expected results as DuckDB SQL over the same tables, used by the tests ------

CHANGE_ENTRIES_SQL = """
SELECT DISTINCT entry_id, database, table_name, entry_type, op,
       CAST(coalesce(len(rows), 0) AS INTEGER) AS row_count, executed_ms
FROM order_changes
"""

ROW_CHANGE_ENTRIES_SQL = """
SELECT DISTINCT entry_id, table_name, op, CAST(coalesce(len(rows), 0) AS INTEGER) AS row_count
FROM order_changes WHERE database = 'shop' AND entry_type = 'ROWDATA'
"""

ROUTED_ENTRIES_SQL = """
SELECT DISTINCT entry_id, 'new_order' AS topic, CAST(coalesce(len(rows), 0) AS INTEGER) AS row_count
FROM order_changes WHERE database = 'shop' AND entry_type = 'ROWDATA'
  AND table_name = 'order_info' AND op = 'INSERT'
"""
