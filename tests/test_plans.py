"""Physical plans: filters reach the scan, only needed columns are read, no Python runs."""

import os

import pytest

from shoppulse.plans import activity, alerts, changes, logs, orders, reports, sales

REPORTS = [
    activity.dau_first_startup, activity.dau_total, activity.dau_hourly, activity.new_devices,
    activity.dau_daily_series, activity.dau_dedup_counts, activity.approx_dau_range,
    alerts.device_window_profile, alerts.alert_flag, alerts.coupon_alerts, alerts.alert_per_minute,
    changes.cdc_scan, changes.cdc_after_image, orders.parse_order, orders.first_order_flag,
    orders.order_amount_hourly, logs.log_stamp, logs.log_route, reports.hourly_dense,
    reports.realtime_total, reports.hourly_map, sales.sale_search, sales.sale_page,
    sales.sales_by_province, sales.sale_user_sku_daily,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_python_in_report_plans(spark, base, report):
    plan = _plan(report(spark, base))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_day_report_pushes_time_range_and_prunes_columns(spark, base):
    plan = _plan(activity.dau_total(spark, base))
    assert "DataFilters: [(ts#" in plan and "ReadSchema: struct<mid:string,ts:bigint>" in plan


def test_keyword_filter_reaches_the_line_scan(spark, base):
    plan = _plan(sales.sale_search(spark, base))
    assert "instr(lower(sku_name" in plan


def test_day_read_of_keyed_table_lists_one_partition(spark, base):
    plan = _plan(activity.table_scan_day(spark, base))
    assert "InMemoryFileIndex(1 paths)" in plan and "log_date=2025-03-05" in plan


def test_copies_are_only_sorted_out_after_records_are_dealt_out(spark, base):
    plan = _plan(logs.log_replay_dedup(spark, base))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
