"""Scans of the input tables.

Each input table is a Parquet dataset ``<base_dir>/<name>.parquet``.  Scans
name the columns they need, so only those reach the reader, and filters on
them are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.sources import fs

TABLES = ("log_lines", "startup_logs", "event_logs", "order_changes",
          "order_lines", "shop_users", "sku_catalog", "provinces")


def table_path(base_dir: str, name: str) -> str:
    """Location of an input table under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one input table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a file stream.

    A table may be one Parquet file or a folder of them.  A single file is
    streamed from its parent folder through a file-name filter, which is how
    a landing folder of topic exports is read as well.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_file(spark, path):
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def read_landing_stream(spark: SparkSession, folder: str, schema,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before heavy per-row work, if the scan is too coarse.

    A large input has many more splits than cores and is left alone.  A table
    stored as a few unsplittable files would otherwise run its per-row work
    (window expansion, JSON parsing) in as many tasks as it has files; then a
    round-robin repartition to the default parallelism is cheaper than the
    single-task stage it replaces.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
