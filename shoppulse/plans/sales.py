"""Sale-detail table and the sale search page's queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.config import DEFAULT_REPORT_DAY
from shoppulse.operators import sales as S
from shoppulse.plans import orders as _O
from shoppulse.plans.orders import feed
from shoppulse.session import run_dir
from shoppulse.sources.tables import read_table

DEFAULT_KEYWORD = "red"


def detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale-detail rows computed from the input tables."""
    lines = read_table(spark, base_dir, "order_lines",
                       ["detail_id", "order_id", "sku_id", "sku_name", "order_price", "sku_num"])
    users = read_table(spark, base_dir, "shop_users", ["user_id", "gender", "birthday",
                                                       "user_level"])
    skus = read_table(spark, base_dir, "sku_catalog", ["sku_id", "tm_id"])
    return S.sale_detail(lines, S.order_heads(feed(spark, base_dir)), users, skus)


def write_sale_detail(rows: DataFrame, folder: str) -> None:
    """Write sale detail partitioned by ``dt``; rewriting a day replaces only that day."""
    (rows.hint("rebalance", "dt").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(folder))


def sale_detail(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Build the sale-detail table, partitioned by day, and read it back."""
    folder = folder or run_dir(spark, "sale-detail")
    write_sale_detail(detail(spark, base_dir), folder)
    return spark.read.parquet(folder).select(*S.SALE_COLUMNS)


def _matches(spark, base_dir, day, keyword):
    return S.matches(detail(spark, base_dir), day, keyword)


def sale_search(spark: SparkSession, base_dir: str, day: str = DEFAULT_REPORT_DAY,
                keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Number of a day's sale-detail rows whose product name holds every term."""
    return _matches(spark, base_dir, day, keyword).agg(F.count(F.lit(1)).alias("total"))


def sale_page(spark: SparkSession, base_dir: str, day: str = DEFAULT_REPORT_DAY,
              keyword: str = DEFAULT_KEYWORD, offset: int = 0, limit: int = 20) -> DataFrame:
    """One page of a day's keyword matches, by detail id."""
    return S.page(_matches(spark, base_dir, day, keyword), offset, limit).select(*S.SALE_COLUMNS)


def sale_age_share(spark: SparkSession, base_dir: str, day: str = DEFAULT_REPORT_DAY,
                   keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Matches per buyer age band, with shares."""
    return S.shares(_matches(spark, base_dir, day, keyword), S.age_band(F.col("user_age")), "band")


def sale_gender_share(spark: SparkSession, base_dir: str, day: str = DEFAULT_REPORT_DAY,
                      keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Matches per buyer gender as stored, with shares."""
    return S.shares(_matches(spark, base_dir, day, keyword), F.col("user_gender"), "user_gender")


def sales_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold per province, every province listed."""
    provinces = read_table(spark, base_dir, "provinces", ["province_id", "name"])
    return S.units_by_province(detail(spark, base_dir), provinces)


def sale_user_sku_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, buyer and product: units, distinct orders and amount."""
    return S.user_sku_daily(detail(spark, base_dir))


# -- expected results as DuckDB SQL over the same tables, used by the tests ------

SALE_DETAIL_SQL = f"""
WITH o AS (SELECT id, image['user_id'] AS user_id, image['province_id'] AS province_id,
                  CASE WHEN {_O.CREATE_TIME_OK} THEN CAST(substr(image['create_time'], 1, 10) AS DATE)
                  END AS dt
           FROM ({_O.NEW_ORDERS_SQL}))
SELECT l.detail_id AS order_detail_id, l.order_id, o.user_id, l.sku_id, u.gender AS user_gender,
       CAST(year(o.dt) - year(u.birthday)
            - CASE WHEN month(o.dt) * 100 + day(o.dt) < month(u.birthday) * 100 + day(u.birthday)
                   THEN 1 ELSE 0 END AS INTEGER) AS user_age,
       u.user_level, l.order_price AS sku_price, l.sku_name, s.tm_id AS sku_tm_id, l.sku_num,
       o.province_id, o.dt
FROM order_lines l JOIN o ON CAST(l.order_id AS VARCHAR) = o.id
LEFT JOIN shop_users u ON CAST(u.user_id AS VARCHAR) = o.user_id
LEFT JOIN sku_catalog s ON s.sku_id = l.sku_id
"""

RED_MATCHES_SQL = f"""
SELECT * FROM ({SALE_DETAIL_SQL})
WHERE dt = DATE '2025-03-05' AND coalesce(contains(lower(sku_name), 'red'), false)
"""

RED_MATCH_COUNT_SQL = f"SELECT count(*) AS total FROM ({RED_MATCHES_SQL})"

RED_FIRST_PAGE_SQL = f"SELECT * FROM ({RED_MATCHES_SQL}) ORDER BY order_detail_id LIMIT 20"

RED_AGE_SHARES_SQL = f"""
WITH b AS (SELECT CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN 'under 20'
                       WHEN user_age < 30 THEN '20 to 29' ELSE '30 and over' END AS band
           FROM ({RED_MATCHES_SQL}))
SELECT band, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY band
"""

RED_GENDER_SHARES_SQL = f"""
SELECT user_gender, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM ({RED_MATCHES_SQL}) GROUP BY user_gender
"""

UNITS_BY_PROVINCE_SQL = f"""
SELECT p.province_id, p.name, CAST(coalesce(sum(d.sku_num), 0) AS BIGINT) AS units
FROM provinces p LEFT JOIN ({SALE_DETAIL_SQL}) d ON d.province_id = CAST(p.province_id AS VARCHAR)
GROUP BY p.province_id, p.name
"""

USER_SKU_DAILY_SQL = f"""
SELECT dt, user_id, sku_id, sum(sku_num) AS sku_num, count(DISTINCT order_id) AS order_count,
       CAST(sum(sku_price * sku_num) AS DECIMAL(38,2)) AS order_amount
FROM ({SALE_DETAIL_SQL}) WHERE dt IS NOT NULL GROUP BY dt, user_id, sku_id
"""
