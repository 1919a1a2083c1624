"""Hand-made coupon-abuse cases; times are seconds after 2024-01-05 10:00 UTC."""

import pytest
from pyspark.sql import functions as F

from shoppulse.operators import alerts as AL

BASE_MS = 1704448800000

# Events are made up for the test: (device, account or None, action, second).
CASES = {
    "A": [("u1", "coupon", 10), ("u2", "coupon", 20), ("u3", "coupon", 30)],
    "B": [("u1", "coupon", 10), ("u1", "coupon", 20), ("u2", "coupon", 30)],
    "C": [("u1", "coupon", 10), ("u9", "clickItem", 15), ("u2", "coupon", 20), ("u3", "coupon", 30)],
    "D": [("u9", "clickItem", 0), ("u1", "coupon", 10), ("u2", "coupon", 20), ("u3", "coupon", 30)],
    "E": [("u1", "coupon", 10), ("u2", "coupon", 20), ("u3", "coupon", 30), ("u9", "clickItem", 40)],
    "F": [("u1", "coupon", 0), ("u2", "coupon", 20), ("u3", "coupon", 300)],
    "G": [("u1", "coupon", 10), ("u2", "coupon", 20), (None, "coupon", 30)],
}
EXPECTED_WINDOWS = {"A": 56, "B": 0, "C": 0, "D": 2, "E": 2, "F": 0, "G": 0}
EXPECTED_ALERTS = {"A": 6, "B": 0, "C": 0, "D": 1, "E": 1, "F": 0, "G": 0}


@pytest.fixture(scope="module")
def events(spark):
    rows, offset = [], 0
    for device, evs in CASES.items():
        for uid, evid, sec in evs:
            rows.append((offset, device, uid, evid, "10017", BASE_MS + sec * 1000))
            offset += 1
    rows.append((offset, "A", "u1", "coupon", "10017", BASE_MS + 10_000))  # a replayed copy
    rows[-1] = (0,) + rows[-1][1:]
    return spark.createDataFrame(
        rows, "topic_offset long, mid string, uid string, evid string, itemid string, ts long")


def test_flagged_windows_per_device(events):
    flagged = AL.flagged_windows(events).groupBy("mid").count().collect()
    got = {r["mid"]: r["count"] for r in flagged}
    assert {k: got.get(k, 0) for k in CASES} == EXPECTED_WINDOWS


def test_alert_windows_span(events):
    ends = [r["ts"] for r in AL.flagged_windows(events).where(F.col("mid") == "A").collect()]
    assert min(ends) == BASE_MS + 35_000 and max(ends) == BASE_MS + 310_000
    d = sorted(r["ts"] for r in AL.flagged_windows(events).where(F.col("mid") == "D").collect())
    assert d == [BASE_MS + 305_000, BASE_MS + 310_000]


def test_one_alert_per_minute_latest_wins(events):
    alerts = AL.per_minute(AL.flagged_windows(events)).collect()
    got = {}
    for r in alerts:
        got[r["mid"]] = got.get(r["mid"], 0) + 1
    assert {k: got.get(k, 0) for k in CASES} == EXPECTED_ALERTS
    first = min((r for r in alerts if r["mid"] == "A"), key=lambda r: r["ts"])
    assert first["alert_id"] == "A_28407480" and first["ts"] == BASE_MS + 55_000
    assert first["events"] == ["coupon", "coupon", "coupon"]
    assert len({r["alert_id"] for r in alerts}) == len(alerts)


def test_pruned_equals_unpruned(events):
    pruned = {(r["mid"], r["ts"]) for r in AL.flagged_windows(events).collect()}
    profiled = AL.profile(AL.expand_windows(AL.valid_events(events)))
    plain = {(r["mid"], r["window_end_ms"])
             for r in profiled.where(AL.flag(profiled)).collect()}
    assert pruned == plain


@pytest.mark.parametrize("listing", [
    AL.flagged_windows, lambda rows: AL.per_minute(AL.flagged_windows(rows, last_of_minute=True)),
    lambda rows: AL.cancellations(rows.withColumn("arrived_ms", F.col("ts"))),
    lambda rows: AL.day_profiles(rows, "2025-03-05")])
def test_events_are_not_multiplied_by_windows_before_a_shuffle(events, listing):
    plan = listing(events)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "sequence(" not in plan.split("Exchange")[-1]


def test_only_the_last_flagged_window_of_a_minute_is_passed_on(events):
    last = AL.flagged_windows(events, last_of_minute=True)
    assert last.count() == sum(EXPECTED_ALERTS.values())
    assert sorted(AL.per_minute(last).collect()) == sorted(
        AL.per_minute(AL.flagged_windows(events)).collect())
