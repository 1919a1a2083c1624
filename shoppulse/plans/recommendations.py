"""Products that interest the same accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.sources.tables import read_table

BLOCK_PRODUCTS = 128  # products of an account that are paired together


def block_pairs(interest: DataFrame) -> DataFrame:
    """Every two blocks of an account's products, as ``block`` and ``other``; a block is its own too.

    Products are in order, so none of ``other`` is smaller than all of ``block``.
    """
    blocks = F.expr(f"transform(sequence(0, (size(items) - 1) div {BLOCK_PRODUCTS}), "
                    f"i -> slice(items, i * {BLOCK_PRODUCTS} + 1, {BLOCK_PRODUCTS}))")
    return (interest.groupBy("uid").agg(F.sort_array(F.collect_list("sku_id")).alias("items"))
            .where(F.size("items") > 1).select(blocks.alias("blocks"))
            .select("blocks", F.posexplode("blocks").alias("place", "block"))
            .select("block", F.explode(F.expr("slice(blocks, place + 1, size(blocks))")).alias("other")))


def _common_accounts(interest: DataFrame) -> DataFrame:
    """How many accounts share each two products, the smaller id first.

    Pairs of blocks are dealt out, so a very active account makes its pairs in many tasks, yet
    each of its products is sent once a block, not once for each other product.  Every task adds
    up its pairs before they are shuffled; the fewer tasks there are, the more of them merge.
    """
    tasks = 2 * interest.sparkSession.sparkContext.defaultParallelism
    return (block_pairs(interest).repartition(tasks)
            .select(F.explode("block").alias("sku_id"), "other")
            .select("sku_id", F.explode("other").alias("related_sku_id"))
            .where("sku_id < related_sku_id")
            .groupBy("sku_id", "related_sku_id").agg(F.count(F.lit(1)).alias("common_accounts")))


def related_items(spark: SparkSession, base_dir: str, most: int = 10) -> DataFrame:
    """For each product the ``most`` others that most share its interested accounts.

    An account is interested in every catalogue product that one of its events names.  The
    similarity of two products is their common accounts divided by those of either.
    """
    skus = read_table(spark, base_dir, "sku_catalog", ["sku_id"]).select(
        "sku_id", F.col("sku_id").cast("string").alias("itemid")).distinct()
    interest = (read_table(spark, base_dir, "event_logs", ["uid", "itemid"])
                .where("uid is not null").distinct().join(skus, "itemid").select("uid", "sku_id"))
    accounts = interest.groupBy("sku_id").agg(F.count(F.lit(1)).alias("accounts"))
    similar = (_common_accounts(interest).join(accounts, "sku_id")
               .join(accounts.toDF("related_sku_id", "related_accounts"), "related_sku_id")
               .withColumn("similarity", F.expr(
                   "common_accounts / (accounts + related_accounts - common_accounts)"))
               .select("common_accounts", "similarity", F.inline(F.expr(
                   "array(struct(sku_id, related_sku_id), "
                   "struct(related_sku_id as sku_id, sku_id as related_sku_id))"))))
    order = Window.partitionBy("sku_id").orderBy(F.desc("similarity"), "related_sku_id")
    return (similar.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= most)
            .select("sku_id", "position", "related_sku_id", "common_accounts", "similarity"))
