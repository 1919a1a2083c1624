"""Dashboard reports over startups and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.config import DEFAULT_REPORT_DAY
from shoppulse.operators import orders as O
from shoppulse.operators import reports as R
from shoppulse.plans import activity as _A
from shoppulse.plans import orders as _O
from shoppulse.plans.orders import feed
from shoppulse.sources.tables import read_table


def _startups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "startup_logs", ["mid", "ts"])


def _dated(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.dated_orders(feed(spark, base_dir))


def hourly_map(spark: SparkSession, base_dir: str, day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Hourly device counts and order amounts of a day, each folded into a map."""
    return R.hourly_map(_startups(spark, base_dir), _dated(spark, base_dir), day)


def hourly_dense(spark: SparkSession, base_dir: str, day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Today and yesterday on a full 24-hour axis for both metrics."""
    return R.hourly_dense(spark, _startups(spark, base_dir), _dated(spark, base_dir), day)


def realtime_total(spark: SparkSession, base_dir: str, day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """The day's three headline tiles."""
    return R.realtime_total(_startups(spark, base_dir), _dated(spark, base_dir), day)


def dau_today_yesterday(spark: SparkSession, base_dir: str,
                        day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Hourly device counts of a day and the day before, side by side."""
    return R.dau_today_yesterday(_startups(spark, base_dir), day)


def order_today_yesterday(spark: SparkSession, base_dir: str,
                          day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Hourly order amounts of a day and the day before, side by side."""
    return R.order_today_yesterday(_dated(spark, base_dir), day)


# -- expected results as DuckDB SQL over the same tables, used by the tests ------

_FIRST_HOURS = f"""
SELECT log_date, mid, lpad(CAST(CAST(floor((min(ts) % 86400000) / 3600000.0) AS INTEGER) AS VARCHAR),
                            2, '0') AS hour
FROM ({_A.VALID_STARTUPS_SQL}) GROUP BY log_date, mid
"""

DAU_TODAY_YESTERDAY_SQL = f"""
SELECT hour, CAST(NULLIF(count(*) FILTER (WHERE log_date = DATE '2025-03-05'), 0) AS BIGINT) AS today,
       CAST(NULLIF(count(*) FILTER (WHERE log_date = DATE '2025-03-04'), 0) AS BIGINT) AS yesterday
FROM ({_FIRST_HOURS}) WHERE log_date IN (DATE '2025-03-05', DATE '2025-03-04') GROUP BY hour
"""

ORDER_TODAY_YESTERDAY_SQL = f"""
SELECT create_hour AS hour,
       CAST(sum(total_amount) FILTER (WHERE create_date = DATE '2025-03-05') AS DECIMAL(16,2)) AS today,
       CAST(sum(total_amount) FILTER (WHERE create_date = DATE '2025-03-04') AS DECIMAL(16,2))
         AS yesterday
FROM ({_O.DATED_ORDERS_SQL}) WHERE create_date IN (DATE '2025-03-05', DATE '2025-03-04')
GROUP BY create_hour
"""

HOURLY_DENSE_SQL = f"""
WITH h AS (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour FROM range(24) t(i)),
d AS ({DAU_TODAY_YESTERDAY_SQL}), o AS ({ORDER_TODAY_YESTERDAY_SQL})
SELECT 'dau' AS metric, h.hour, CAST(coalesce(d.today, 0) AS DOUBLE) AS today,
       CAST(coalesce(d.yesterday, 0) AS DOUBLE) AS yesterday FROM h LEFT JOIN d USING (hour)
UNION ALL
SELECT 'order_amount', h.hour, CAST(coalesce(o.today, 0) AS DOUBLE),
       CAST(coalesce(o.yesterday, 0) AS DOUBLE) FROM h LEFT JOIN o USING (hour)
"""

REALTIME_TOTAL_SQL = f"""
SELECT 1 AS position, 'dau' AS id, '新增日活' AS name, CAST(dau AS DOUBLE) AS value
FROM ({_A.DAU_TOTAL_SQL})
UNION ALL SELECT 2, 'new_mid', '新增设备', CAST(new_mid AS DOUBLE) FROM ({_A.NEW_DEVICES_SQL})
UNION ALL SELECT 3, 'order_amount', '新增交易额', CAST(order_amount AS DOUBLE)
FROM ({_O.ORDER_AMOUNT_TOTAL_SQL})
"""
