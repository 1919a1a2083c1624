import datetime as dt

from pyspark.sql import functions as F

from shoppulse.functions import text as T
from shoppulse.functions.time import previous_day, utc_date, utc_hour
from shoppulse.sources import logs as L


def test_mask_phone_keeps_four_characters_and_seven_asterisks(spark):
    df = spark.createDataFrame([("13800000042",), ("12",), ("",), (None,), ("+86 1380",)], "tel string")
    got = [r[0] for r in df.select(T.mask_phone(F.col("tel"))).collect()]
    assert got == ["1380*******", "12*******", "*******", None, "+86 *******"]


def test_amount_reads_text_as_two_decimals(spark):
    df = spark.createDataFrame([("12.50",), ("12.5",), ("",), (None,), ("abc",)], "a string")
    got = [r[0] for r in df.select(T.amount(F.col("a"))).collect()]
    assert [str(x) if x is not None else None for x in got] == ["12.50", "12.50", None, None, None]


def test_create_time_only_in_exact_form(spark):
    rows = [("2025-03-05 07:08:09",), ("2025/03/05 07:08",), ("",), (None,), ("2025-03-05 25:00:00",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(T.create_date(F.col("t")), T.create_hour(F.col("t"))).collect()
    assert got[0] == (dt.date(2025, 3, 5), "07")
    assert all(r == (None, None) for r in got[1:])


def test_utc_day_and_hour_of_epoch_ms(spark):
    df = spark.createDataFrame([(1741219199000,), (1741219201000,), (None,)], "ts long")
    got = df.select(utc_date("ts"), utc_hour("ts")).collect()
    assert got == [(dt.date(2025, 3, 5), "23"), (dt.date(2025, 3, 6), "00"), (None, None)]


def test_previous_day_crosses_leap_day():
    assert previous_day("2024-03-01") == "2024-02-29"


def test_keyword_terms_all_must_match_ignoring_case(spark):
    df = spark.createDataFrame([("Red Shoe",), ("red",), (None,), ("SHOE RED big",)], "n string")
    got = [r[0] for r in df.select(T.contains_all_terms(F.col("n"), "shoe RED")).collect()]
    assert got == [True, False, False, True]
    assert [r[0] for r in df.select(T.contains_all_terms(F.col("n"), "")).collect()] == [True] * 4


# Log bodies below are made up for the test.
BODIES = [
    (1, '{"type":"startup","mid":"m1","ts":5,"ext":{"a":[1,2.50]},"lat":55.0,"n":"über"}'),
    (2, '{"type":"Startup","mid":"m2","ts":"7"}'),
    (3, '{"mid":"m3"}'),
    (4, '﻿{"type":"startup"}'),
    (5, '{"a":1} x'),
    (6, '[1,2]'),
    (7, ''),
    (8, 'logString={"a":1}'),
    (9, '{"a":'),
    (10, '12'),
    (11, '{"type":"startup","mid":7,"uid":null}'),
]


def _judged(spark):
    df = spark.createDataFrame([(i, 1000 + i, b) for i, b in BODIES],
                               "line_id long, received_ms long, body string")
    return L.intake(df)


def test_only_whole_json_objects_are_valid(spark):
    got = {r["line_id"]: (r["is_valid"], r["reason"]) for r in _judged(spark).collect()}
    assert {k for k, (ok, _) in got.items() if ok} == {1, 2, 3, 11}
    assert all(reason for ok, reason in got.values() if not ok)


def test_stamp_replaces_ts_and_keeps_other_fields(spark):
    import json
    rows = {r["line_id"]: r for r in L.stamp(_judged(spark)).collect()}
    one = json.loads(rows[1]["value"])
    assert one["ts"] == 1001 and one["ext"] == {"a": [1, 2.5]} and one["n"] == "über"
    assert '"lat":55.0' in rows[1]["value"] and "2.50" in rows[1]["value"]
    assert json.loads(rows[2]["value"])["ts"] == 1002
    assert json.loads(rows[3]["value"])["ts"] == 1003


def test_route_is_exact_on_type(spark):
    got = {r["line_id"]: r["topic"] for r in L.route(_judged(spark)).collect()}
    assert got == {1: "startup", 2: "event", 3: "event", 11: "startup"}


def test_decode_startups_rejects_missing_device(spark):
    good, bad = L.decode_startups(_judged(spark))
    assert {r["line_id"]: r["mid"] for r in good.collect()} == {1: "m1", 11: "7"}
    assert bad.count() == 0
    ev_good, ev_bad = L.decode_events(_judged(spark))
    assert {r["line_id"] for r in ev_good.collect()} == {2, 3}


def test_topic_records_decode_to_typed_rows(spark):
    from shoppulse.sources import topics
    # Topic records are made up for the test.
    records = spark.createDataFrame(
        [(5, '{"type":"startup","mid":"m1","uid":42,"ts":1741132800000,"ext":{"a":1}}'),
         (6, '{"type":"event","mid":"m2","evid":"coupon","itemid":10017,"pgid":3,"ts":7}'),
         (7, "not json")], "topic_offset long, value string")
    s = topics.decode_startup_records(records).collect()
    assert (s[0].topic_offset, s[0].mid, s[0].uid, s[0].ts) == (5, "m1", "42", 1741132800000)
    assert s[2].mid is None and s[2].ts is None
    e = topics.decode_event_records(records).collect()
    assert (e[1].evid, e[1].itemid, e[1].pgid, e[1].ts) == ("coupon", "10017", "3", 7)


def test_change_routing_follows_the_mapping(spark):
    from shoppulse.sources import changes as C
    # Change entries are made up for the test.
    rows = spark.createDataFrame(
        [(1, "shop", "order_info", "ROWDATA", "INSERT"), (2, "shop", "user_info", "ROWDATA", "UPDATE"),
         (3, "shop", "order_info", "ROWDATA", "DELETE"), (4, "shop_audit", "order_info", "ROWDATA", "INSERT"),
         (5, "shop", "", "TRANSACTIONEND", None)],
        "entry_id long, database string, table_name string, entry_type string, op string")
    routes = {("order_info", "INSERT"): "new_order", ("user_info", "UPDATE"): "user_change"}
    got = {r.entry_id: r.topic for r in rows.where(C.in_scope())
           .select("entry_id", C.route_topic(routes).alias("topic")).collect()}
    assert got == {1: "new_order", 2: "user_change", 3: None}


# Bodies that are hard to check or to stamp, made up for the test.
LONG = "x" * 100_000 + '\\"' * 3_000
HARD = {
    '{"a":1}]': None, '{"a":1}] junk': None, '{"a":1}} junk': None, '{"a":[1]} [{"b":2}': None,
    '{"ts":1,"o":{"ts":5.50,"n":' + "7" * 45 + '},"d":55.0,"e":2.50}':
        '{"ts":9,"o":{"ts":5.50,"n":' + "7" * 45 + '},"d":55.0,"e":2.50}',
    '{"o":[{"ts":"}"}], "ts" : {"a":[1,2]} ,"d":55.0}': '{"o":[{"ts":"}"}], "ts":9,"d":55.0}',
    '{\n "a": [1],\r\n "o": {"ts": 3}\n}': '{ "a": [1],   "o": {"ts": 3} ,"ts":9}',
    '{"ts":"' + LONG + '","d":1.0}': '{"ts":9,"d":1.0}',
}


def test_hard_bodies_are_judged_and_stamped_exactly(spark):
    rows = [(i, 9, body) for i, body in enumerate(HARD)]
    judged = L.intake(spark.createDataFrame(rows, "line_id long, received_ms long, body string"))
    got = {r["line_id"]: r["value"] for r in L.stamp(judged).collect()}
    for i, (body, wanted) in enumerate(HARD.items()):
        assert (got.get(i) or "").replace(" ", "") == (wanted or "").replace(" ", ""), body[:60]
        assert "\n" not in (got.get(i) or "")
    assert all(r["reason"] for r in L.rejects(judged).collect())


def test_numbers_become_their_own_digits(spark):
    body = '{"type":"event","mid":"m","itemid":10.50,"pgid":' + "3" * 45 + "}"
    rows = spark.createDataFrame([(1, 9, body)], "line_id long, received_ms long, body string")
    (row,) = L.decode_events(L.intake(rows))[0].collect()
    assert (row.itemid, row.pgid) == ("10.50", "3" * 45)
