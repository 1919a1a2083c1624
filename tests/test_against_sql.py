"""Each report equals its reference SQL, run in DuckDB over the same tables."""

import decimal
import os

import duckdb
import pytest

from shoppulse.plans import activity, alerts, changes, logs, orders, reports, sales

CASES = {
    "startup_date_hour": (activity.startup_date_hour, activity.STARTUP_DATE_HOUR_SQL),
    "dau_first_startup": (activity.dau_first_startup, activity.FIRST_STARTUP_PER_DAY_SQL),
    "dau_total": (activity.dau_total, activity.DAU_TOTAL_SQL),
    "dau_hourly": (activity.dau_hourly, activity.DAU_HOURLY_SQL),
    "dau_anti_join": (activity.dau_anti_join, activity.DAU_ANTI_JOIN_SQL),
    "dau_seen_set": (activity.dau_seen_set, activity.SEEN_PAIRS_SQL),
    "dau_dedup_counts": (activity.dau_dedup_counts, activity.DEDUP_COUNTS_SQL),
    "new_devices": (activity.new_devices, activity.NEW_DEVICES_SQL),
    "table_scan_day": (activity.table_scan_day, activity.DAY_OF_DAU_TABLE_SQL),
    "dau_daily_series": (activity.dau_daily_series, activity.DAILY_DAU_SQL),
    "dau_backfill": (activity.dau_backfill, activity.FIRST_SEEN_PER_DAY_SQL),
    "dau_by_channel_version": (activity.dau_by_channel_version,
                               activity.DAU_BY_CHANNEL_VERSION_SQL),
    "order_status_daily": (orders.order_status_daily, orders.ORDER_STATUS_DAILY_SQL),
    "device_window_profile": (alerts.device_window_profile, alerts.DAY_WINDOW_PROFILES_SQL),
    "alert_flag": (alerts.alert_flag, alerts.DAY_WINDOW_FLAGS_SQL),
    "coupon_alerts": (alerts.coupon_alerts, alerts.FLAGGED_WINDOWS_SQL),
    "hot_device_report": (alerts.hot_device_report, alerts.HOT_DEVICES_SQL),
    "alert_per_minute": (alerts.alert_per_minute, alerts.ALERTS_PER_MINUTE_SQL),
    "cdc_scan": (changes.cdc_scan, changes.CHANGE_ENTRIES_SQL),
    "cdc_row_changes": (changes.cdc_row_changes, changes.ROW_CHANGE_ENTRIES_SQL),
    "cdc_route": (changes.cdc_route, changes.ROUTED_ENTRIES_SQL),
    "order_state_merge": (orders.order_state_merge, orders.ORDER_STATE_SQL),
    "parse_order": (orders.parse_order, orders.PARSED_ORDERS_SQL),
    "order_date_hour": (orders.order_date_hour, orders.ORDER_DATE_HOUR_SQL),
    "order_mask_phone": (orders.order_mask_phone, orders.MASKED_PHONES_SQL),
    "first_order_flag": (orders.first_order_flag, orders.FIRST_ORDER_FLAGS_SQL),
    "order_amount_total": (orders.order_amount_total, orders.ORDER_AMOUNT_TOTAL_SQL),
    "order_amount_hourly": (orders.order_amount_hourly, orders.ORDER_AMOUNT_HOURLY_SQL),
    "hourly_dense": (reports.hourly_dense, reports.HOURLY_DENSE_SQL),
    "log_replay_dedup": (logs.log_replay_dedup, logs.DISTINCT_EVENT_RECORDS_SQL),
    "realtime_total": (reports.realtime_total, reports.REALTIME_TOTAL_SQL),
    "dau_today_yesterday": (reports.dau_today_yesterday, reports.DAU_TODAY_YESTERDAY_SQL),
    "order_today_yesterday": (reports.order_today_yesterday, reports.ORDER_TODAY_YESTERDAY_SQL),
    "sale_detail": (sales.sale_detail, sales.SALE_DETAIL_SQL),
    "sale_search": (sales.sale_search, sales.RED_MATCH_COUNT_SQL),
    "sale_page": (sales.sale_page, sales.RED_FIRST_PAGE_SQL),
    "sale_age_share": (sales.sale_age_share, sales.RED_AGE_SHARES_SQL),
    "sale_gender_share": (sales.sale_gender_share, sales.RED_GENDER_SHARES_SQL),
    "sales_by_province": (sales.sales_by_province, sales.UNITS_BY_PROVINCE_SQL),
    "sale_user_sku_daily": (sales.sale_user_sku_daily, sales.USER_SKU_DAILY_SQL),
}

TABLES = ["startup_logs", "event_logs", "order_changes", "order_lines", "shop_users",
          "sku_catalog", "provinces"]


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    base = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{base}/{name}.parquet'")
    return base, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, tables, name):
    base, con = tables
    plan, sql = CASES[name]
    got = _rows(plan(spark, base).collect())
    want = _rows(con.sql(sql).fetchall())
    assert got == want
