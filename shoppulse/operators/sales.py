"""Sale detail: order lines with their order, buyer and product.

Lines join orders on the order id (both large, shuffled on the key) and
buyers on the user id (adaptive execution splits a hot buyer's partition).
Products and provinces are joined without a hint: adaptive execution broadcasts
them where their measured size allows it, and shuffles them otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoppulse.functions import text as T
from shoppulse.functions.time import checked_day
from shoppulse.operators import orders as O
from shoppulse.sources import changes as C

SALE_COLUMNS = ["order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age",
                "user_level", "sku_price", "sku_name", "sku_tm_id", "sku_num", "province_id", "dt"]


def whole_years(birthday: Column, on: Column) -> Column:
    """Completed years from ``birthday`` to ``on`` (null when either is null)."""
    before_birthday = (F.month(on) * 100 + F.dayofmonth(on)) < (
        F.month(birthday) * 100 + F.dayofmonth(birthday))
    return (F.year(on) - F.year(birthday) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def order_heads(changes: DataFrame) -> DataFrame:
    """``(id, user_id, province_id, dt)`` of every new order (one per id)."""
    orders = O.new_orders(changes, ["user_id", "province_id", "create_time"])
    return orders.select(
        "id", C.image_field("user_id").alias("user_id"),
        C.image_field("province_id").alias("province_id"),
        T.create_date(C.image_field("create_time")).alias("dt"))


def sale_detail(lines: DataFrame, orders: DataFrame, users: DataFrame,
                skus: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One sale-detail row per order line whose order exists.

    ``orders`` is ``order_heads``; lines match on the order id's decimal text.
    Buyer fields are null when the buyer is unknown; the brand is null for an
    unknown product.  ``also`` names further columns of ``orders`` to keep.
    """
    line_cols = lines.select(
        F.col("detail_id").alias("order_detail_id"), "order_id",
        F.col("order_id").cast("string").alias("order_key"), "sku_id",
        F.col("order_price").alias("sku_price"), "sku_name", "sku_num")
    joined = line_cols.join(orders.withColumnRenamed("id", "order_key"), "order_key")
    buyers = users.select(F.col("user_id").cast("string").alias("user_id"),
                          F.col("gender").alias("user_gender"), "birthday", "user_level")
    joined = joined.join(buyers, "user_id", "left")
    brands = skus.select("sku_id", F.col("tm_id").alias("sku_tm_id"))
    joined = joined.join(brands, "sku_id", "left")
    return joined.select(
        "order_detail_id", "order_id", "user_id", "sku_id", "user_gender",
        whole_years(F.col("birthday"), F.col("dt")).alias("user_age"),
        "user_level", "sku_price", "sku_name", "sku_tm_id", "sku_num", "province_id", "dt",
        *also)


def matches(detail: DataFrame, day: str, keyword: str | None) -> DataFrame:
    """Rows of ``day`` whose product name holds every keyword term (any case)."""
    return detail.where((F.col("dt") == F.lit(checked_day(day)).cast("date"))
                        & T.contains_all_terms(F.col("sku_name"), keyword))


def page(matched: DataFrame, offset: int = 0, limit: int = 20) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` by detail id, planned as a top-k."""
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    return matched.orderBy("order_detail_id").offset(offset).limit(limit)


def age_band(age: Column) -> Column:
    """Age band of a buyer: under 20, 20 to 29, 30 and over, or unknown."""
    return (F.when(age.isNull(), F.lit("unknown"))
            .when(age < 20, F.lit("under 20"))
            .when(age < 30, F.lit("20 to 29"))
            .otherwise(F.lit("30 and over")))


def shares(matched: DataFrame, group: Column, name: str) -> DataFrame:
    """Count per group and its share of all matched rows.

    The grand total comes from the same grouped rows (a window over the small
    grouped result), so the matches are aggregated once.
    """
    counted = matched.groupBy(group.alias(name)).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counted.withColumn("share", F.col("row_count") / total)


def units_by_province(detail: DataFrame, provinces: DataFrame) -> DataFrame:
    """Units sold per province, every province listed (0 when none sold)."""
    units = (detail.groupBy("province_id").agg(F.sum("sku_num").alias("units"))
             .withColumnRenamed("province_id", "province_key"))
    listed = provinces.select(
        "province_id", "name", F.col("province_id").cast("string").alias("province_key"))
    return (listed.join(units, "province_key", "left")
            .select("province_id", "name", F.coalesce("units", F.lit(0)).cast("long")
                    .alias("units")))


def user_sku_daily(detail: DataFrame) -> DataFrame:
    """Per day, buyer and product: units, distinct orders and exact amount."""
    return (detail.where(F.col("dt").isNotNull())
            .groupBy("dt", "user_id", "sku_id")
            .agg(F.sum("sku_num").alias("sku_num"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.sum(F.col("sku_price") * F.col("sku_num")).cast("decimal(38,2)")
                 .alias("order_amount")))
