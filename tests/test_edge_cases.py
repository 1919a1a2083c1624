"""Hand-written edge cases over small tables made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoppulse.plans import activity, changes, orders, reports
from shoppulse.sources import logs as L

D = "2024-01-05"
D_MS = 1704412800000
HOUR = 3_600_000
STARTUP_SCHEMA = ("topic_offset long, type string, mid string, uid string, appid string, "
                  "area string, os string, ch string, vs string, ts long")
CHANGE_SCHEMA = ("entry_id long, log_file string, database string, table_name string, "
                 "entry_type string, op string, executed_ms long, rows array<map<string,string>>")


def _startup(offset, mid, ts, uid="u"):
    return (offset, "startup", mid, uid, "shop", "x", "ios", "c", "1.0", ts)


def _order(oid, created, amount="10.00", tel="13800000042", user="7", province="1"):
    return {"id": oid, "create_time": created, "total_amount": amount, "consignee_tel": tel,
            "user_id": user, "province_id": province, "order_status": "1001"}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    startups = [
        _startup(0, "a", D_MS + 9 * HOUR + 600_000),      # 09:10
        _startup(1, "a", D_MS + 8 * HOUR + 300_000),      # 08:05, arrives later
        _startup(2, "b", D_MS + 24 * HOUR - 1000),        # 23:59:59
        _startup(3, "b", D_MS + 24 * HOUR + 1000),        # 00:00:01 next day
        _startup(4, None, D_MS), _startup(5, "c", None),  # not valid
    ]
    spark.createDataFrame(startups, STARTUP_SCHEMA).write.parquet(f"{folder}/startup_logs.parquet")
    entries = [
        (1, "f", "shop", "order_info", "ROWDATA", "INSERT", 1,
         [_order("1", f"{D} 06:10:00"), _order("2", f"{D} 06:20:00", amount="")]),
        (2, "f", "shop", "order_info", "ROWDATA", "UPDATE", 2, [_order("1", f"{D} 06:10:00")]),
        (3, "f", "shop", "user_info", "ROWDATA", "INSERT", 3, [{"id": "9"}]),
        (4, "f", "shop_audit", "order_info", "ROWDATA", "INSERT", 4, [_order("3", f"{D} 07:00:00")]),
        (5, "f", "shop", "", "TRANSACTIONEND", None, 5, []),
        (1, "f", "shop", "order_info", "ROWDATA", "INSERT", 1,
         [_order("1", f"{D} 06:10:00"), _order("2", f"{D} 06:20:00", amount="")]),
    ]
    spark.createDataFrame(entries, CHANGE_SCHEMA).write.parquet(f"{folder}/order_changes.parquet")
    users = [(7, "l", "n", "F", dt.date(2004, 1, 6), "1", dt.datetime(2020, 1, 1)),
             (8, "l", "n", "M", dt.date(2004, 1, 5), "2", dt.datetime(2020, 1, 1)),
             (9, "l", "n", "M", dt.date(1994, 1, 6), "3", dt.datetime(2020, 1, 1)),
             (10, "l", "n", "f", dt.date(1994, 1, 5), "3", dt.datetime(2020, 1, 1))]
    spark.createDataFrame(users, "user_id long, login_name string, nick_name string, gender string, "
                          "birthday date, user_level string, create_time timestamp") \
        .write.parquet(f"{folder}/shop_users.parquet")
    return str(folder)


def test_earliest_startup_wins_and_days_split_at_midnight(spark, base):
    rows = {(r.log_date.isoformat(), r.mid): r.log_hour
            for r in activity.dau_first_startup(spark, base).collect()}
    assert rows == {(D, "a"): "08", (D, "b"): "23", ("2024-01-06", "b"): "00"}
    assert {r.log_hour: r.dau for r in activity.dau_hourly(spark, base, day=D).collect()} == {
        "08": 1, "23": 1}


def test_empty_day_gives_zero_devices_null_amount_and_three_tiles(spark, base):
    assert activity.dau_total(spark, base, day="2024-02-01").first().dau == 0
    assert orders.order_amount_total(spark, base, day="2024-02-01").first().order_amount is None
    tiles = [(r.position, r.id, r.value)
             for r in reports.realtime_total(spark, base, day="2024-02-01").orderBy("position").collect()]
    assert tiles == [(1, "dau", 0.0), (2, "new_mid", 0.0), (3, "order_amount", None)]


def test_one_hour_of_orders_fills_a_24_hour_axis(spark, base):
    rows = [r for r in reports.hourly_dense(spark, base, day=D).collect() if r.metric == "order_amount"]
    assert len(rows) == 24
    assert [r.hour for r in rows if r.today] == ["06"] and sum(r.today for r in rows) == 10.0


def test_change_routing_keeps_only_shop_order_inserts(spark, base):
    routed = {r.entry_id: r.row_count for r in changes.cdc_route(spark, base).collect()}
    assert routed == {1: 2}
    parsed = {r.id: r.total_amount for r in orders.parse_order(spark, base).collect()}
    assert set(parsed) == {"1", "2"} and parsed["2"] is None and str(parsed["1"]) == "10.00"
    state = {r.id: r.last_entry_id for r in orders.order_state_merge(spark, base).collect()}
    assert state == {"1": 2, "2": 1}


def test_age_bands_at_the_boundaries(spark, base):
    from pyspark.sql import functions as F
    from shoppulse.operators import sales as S
    users = spark.read.parquet(f"{base}/shop_users.parquet")
    on = F.lit(D).cast("date")
    ages = {r.user_id: r.age for r in users.select(
        "user_id", S.whole_years(F.col("birthday"), on).alias("age")).collect()}
    assert ages == {7: 19, 8: 20, 9: 29, 10: 30}
    bands = users.select(S.age_band(S.whole_years(F.col("birthday"), on)).alias("b")) \
        .groupBy("b").count().collect()
    assert {r.b: r["count"] for r in bands} == {"under 20": 1, "20 to 29": 2, "30 and over": 1}


@pytest.mark.parametrize("report", [activity.dau_total, orders.order_amount_total,
                                    orders.order_amount_hourly, reports.dau_today_yesterday,
                                    reports.order_today_yesterday, reports.realtime_total])
def test_unreadable_day_raises(spark, base, report):
    with pytest.raises(ValueError):
        report(spark, base, day="2024-13-45")


def test_negative_page_raises(spark):
    from shoppulse.operators import sales as S
    rows = spark.createDataFrame([(1,), (2,)], "order_detail_id long")
    assert [r[0] for r in S.page(rows, offset=1, limit=5).collect()] == [2]
    with pytest.raises(ValueError):
        S.page(rows, offset=-1)


def test_repeated_and_escaped_names_in_log_bodies(spark):
    """Bodies made up for the test: valid, and stamped at the top level only."""
    bodies = ['{"a":1,"a":2}', '{"ts":1,"x":2.50,"ts":3}', '{"b":{"ts":5},"t\\u0073":7}',
              '{"n":"\\u00e9","ts":4,"b":{"ts":5.10}}', '{"ts":4,"t\\u0073":7}',
              '{"n":"\\u00e9","ts":4,"v":1.0}']
    lines = spark.createDataFrame(list(enumerate(bodies)), "line_id long, body string").withColumn(
        "received_ms", F.lit(99).cast("long"))
    judged = L.intake(lines)
    assert judged.where("is_valid").count() == len(bodies)
    stamped = {row.line_id: row.value for row in L.stamp(judged).collect()}
    for i, body in enumerate(bodies):
        assert json.loads(stamped[i]) == {**json.loads(body), "ts": 99}
    assert stamped[0] == '{"a":1,"a":2,"ts":99}'
    assert stamped[3] == '{"n":"\\u00e9","ts":99,"b":{"ts":5.10}}'
    assert stamped[5] == '{"n":"\\u00e9","ts":99,"v":1.0}'
    good, _ = L.decode_startups(L.intake(lines.withColumn("body", F.lit(
        '{"type":"startup","mid":"a","mid":"b","uid":1.50,"uid":2.50}'))))
    assert {(row.mid, row.uid) for row in good.collect()} == {("b", "2.50")}
