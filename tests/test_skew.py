"""One device with a third of all rows: results stay whole and equal plain-Python ones."""

import random

import pytest

from shoppulse.operators import activity as A
from shoppulse.operators import alerts as AL

DAY = 1741132800000


@pytest.fixture(scope="module")
def skewed(spark):
    # Rows are made up for the test: mid_hot has a third of them, over few accounts.
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        hot = i % 3 == 0
        mid = "mid_hot" if hot else f"mid_{rng.randrange(400)}"
        uid = f"u{rng.randrange(5 if hot else 900)}"
        evid = rng.choice(["coupon", "coupon", "addCart", "clickItem"] if not hot else
                          ["coupon"] * 9 + ["clickItem"])
        ts = DAY + rng.randrange(0, 3 * 3_600_000)
        rows.append((i, "startup", mid, uid, "app", "a", "ios", "c", "1", evid, str(10000 + i % 7), ts))
    schema = ("topic_offset long, type string, mid string, uid string, appid string, area string, "
              "os string, ch string, vs string, evid string, itemid string, ts long")
    return rows, spark.createDataFrame(rows, schema).repartition(8)


def test_first_startup_per_day_with_a_hot_device(skewed):
    rows, df = skewed
    want = {}
    for r in rows:
        key = (r[2], (r[11] // 86_400_000))
        want[key] = min(want.get(key, r[11]), r[11])
    got = {(r["mid"], r["ts"] // 86_400_000): r["ts"] for r in A.first_startup_per_day(df).collect()}
    assert got == want


def test_alerts_with_a_hot_device_match_unpruned_windows(skewed):
    _, df = skewed
    pruned = {(r["mid"], r["ts"]) for r in AL.flagged_windows(df).collect()}
    profiled = AL.profile(AL.expand_windows(AL.valid_events(df)))
    plain = {(r["mid"], r["window_end_ms"]) for r in profiled.where(AL.flag(profiled)).collect()}
    assert pruned == plain and any(m == "mid_hot" for m, _ in pruned)
