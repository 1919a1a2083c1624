"""Maintenance of keyed tables: compaction of closed days and key counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.time import HOUR_MS
from shoppulse.plans.keyed_table import KeyedTable


def closed_partitions(table: KeyedTable, through_day: str | None = None) -> list[str]:
    """Partition values up to ``through_day`` (default: all but the newest)."""
    values = [v for v in table.partition_values() if v is not None]
    if through_day is None:
        return values[:-1]
    return [v for v in values if v <= through_day]


def compact_closed_days(table: KeyedTable, through_day: str | None = None) -> list[str]:
    """Rewrite closed days into one stored row per key; readers see no change."""
    days = closed_partitions(table, through_day)
    table.compact(days)
    return days


def keys_per_day(table: KeyedTable, table_name: str) -> DataFrame:
    """``(table_name, day, keys)``: distinct keys the reader returns per day."""
    rows = table.read()
    return (rows.groupBy(F.col(table.partition_col).alias("day"))
            .agg(F.count(F.lit(1)).alias("keys"))
            .select(F.lit(table_name).alias("table_name"), "day", "keys"))


def upkeep(spark: SparkSession, tables: dict[str, KeyedTable],
           keep_ms: int = 24 * HOUR_MS) -> DataFrame:
    """Compact whole tables and clear out data that was replaced ``keep_ms`` ago or earlier.

    Returns ``table_name``, the rows its readers get and the rows stored for them, which are
    the same unless a batch has come in since.
    """
    counts = []
    for name, table in tables.items():
        if table.exists():
            table.compact()
            table.remove_replaced(keep_ms)
            counts.append((name, table.read().count(), table.stored().count()))
        else:
            counts.append((name, 0, 0))
    return spark.createDataFrame(counts, "table_name string, row_count long, stored_rows long")
