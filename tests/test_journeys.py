"""Reports over time against plain-Python versions that go through the rows one by one."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shoppulse.operators.as_of import latest_before
from shoppulse.plans import alerts, journeys, orders, recommendations

EPOCH = dt.datetime(1970, 1, 1)


class Tables:
    """The input tables as lists of rows, replayed records once."""

    def __init__(self, base):
        self.base = base

    def rows(self, name, key=None):
        rows = pq.read_table(f"{self.base}/{name}.parquet").to_pylist()
        return list({row[key]: row for row in rows}.values()) if key else rows

    def changes(self):
        """Row changes of the order table in feed order."""
        for entry in sorted(self.rows("order_changes", "entry_id"), key=lambda e: e["entry_id"]):
            if (entry["database"], entry["entry_type"], entry["table_name"]) == (
                    "shop", "ROWDATA", "order_info"):
                for image in entry["rows"]:
                    yield entry, dict(image)

    def new_orders(self):
        """The latest insert of each order, if its create_time is real."""
        latest = {image["id"]: image for entry, image in self.changes()
                  if entry["op"] == "INSERT" and image.get("id") is not None}
        for image in latest.values():
            text = image.get("create_time") or ""
            try:
                at = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            if len(text) == 19:
                yield image, at


def ms(at):
    return (at - EPOCH) // dt.timedelta(milliseconds=1)


def day(ts):
    return (EPOCH + dt.timedelta(milliseconds=ts)).date()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    return Tables(os.path.join(data_dir, request.param))


def test_channel_revenue(spark, tables):
    launches = defaultdict(list)
    for row in tables.rows("startup_logs", "topic_offset"):
        if row["ts"] is not None and row["ch"] is not None and row["uid"]:
            launches[row["uid"]].append((row["ts"], row["topic_offset"], row["ch"]))
    want = {}
    for image, at in tables.new_orders():
        before = [one for one in launches[image.get("user_id")] if one[0] <= ms(at)]
        found = want.setdefault((at.date(), max(before)[2] if before else None), [0, None])
        found[0] += 1
        if image.get("total_amount"):
            found[1] = (found[1] or 0) + round(float(image["total_amount"]) * 100)
    got = {(row.create_date, row.ch): [row.order_count,
                                       None if row.order_amount is None else int(row.order_amount * 100)]
           for row in journeys.channel_revenue(spark, tables.base).collect()}
    assert got == want


def test_shop_funnel(spark, tables):
    steps = [defaultdict(list) for _ in range(4)]
    for row in tables.rows("startup_logs"):
        if row["uid"] and row["ts"] is not None:
            steps[0][day(row["ts"]), row["uid"]].append(row["ts"])
    for row in tables.rows("event_logs"):
        step = {"clickItem": 1, "addCart": 2}.get(row["evid"])
        if row["uid"] and row["ts"] is not None and step:
            steps[step][day(row["ts"]), row["uid"]].append(row["ts"])
    for image, at in tables.new_orders():
        steps[3][at.date(), image.get("user_id")].append(ms(at))
    want = defaultdict(lambda: [0] * 4)
    for date, uid in steps[0]:
        since = 0
        for i, step in enumerate(steps):
            since = min((ts for ts in step[date, uid] if ts >= since), default=None)
            if since is None:
                break
            want[date][i] += 1
    got = {row[0]: list(row[1:]) for row in journeys.shop_funnel(spark, tables.base).collect()}
    assert got == want


def test_device_retention(spark, tables):
    days = defaultdict(set)
    for row in tables.rows("startup_logs"):
        if row["mid"] is not None and row["ts"] is not None:
            days[row["mid"]].add(day(row["ts"]))
    back = Counter((min(seen), (one - min(seen)).days) for seen in days.values() for one in seen)
    want = {key: (n, n / back[key[0], 0]) for key, n in back.items()}
    got = {tuple(row[:2]): tuple(row[2:])
           for row in journeys.device_retention(spark, tables.base).collect()}
    assert got == want


def test_app_visits(spark, tables):
    visits = {}
    for row in tables.rows("startup_logs", "topic_offset"):
        if row["mid"] is not None and row["ts"] is not None:
            visits[row["topic_offset"]] = [row["mid"], row["ts"], row["ts"], 0, set(), set()]
    of_device = defaultdict(list)
    for key, (mid, ts, *_) in visits.items():
        of_device[mid].append((ts, key))
    for row in tables.rows("event_logs", "topic_offset"):
        if row["mid"] is None or row["ts"] is None:
            continue
        begun = [one for one in of_device[row["mid"]] if one[0] <= row["ts"]]
        if begun:
            visit = visits[max(begun)[1]]
            visit[2], visit[3] = max(visit[2], row["ts"]), visit[3] + 1
            visit[4].add(row["pgid"])
            if row["evid"] == "clickItem":
                visit[5].add(row["itemid"])
    want = {key: (mid, start, end, n, len(pages - {None}), len(items - {None}))
            for key, (mid, start, end, n, pages, items) in visits.items()}
    got = {row.visit_id: (row.mid, row.start, row.end, row.event_count, row.page_count,
                          row.clicked_items)
           for row in journeys.app_visits(spark, tables.base).selectExpr(
               "*", "unix_millis(started_at) as start", "unix_millis(ended_at) as end").collect()}
    assert got == want


def test_related_items(spark, tables):
    skus = {str(row["sku_id"]): row["sku_id"] for row in tables.rows("sku_catalog")}
    accounts = defaultdict(set)
    for row in tables.rows("event_logs"):
        if row["uid"] is not None and row["itemid"] in skus:
            accounts[skus[row["itemid"]]].add(row["uid"])
    want = set()
    for sku, own in accounts.items():
        shared = [(-len(own & other) / len(own | other), key, len(own & other))
                  for key, other in accounts.items() if key != sku and own & other]
        want |= {(sku, i + 1, key, common, -score)
                 for i, (score, key, common) in enumerate(sorted(shared)[:10])}
    assert {tuple(row) for row in recommendations.related_items(spark, tables.base).collect()} == want


def test_products_of_a_very_active_account_are_not_sent_with_each_other_one(spark):
    interest = spark.range(1000).selectExpr("'a' as uid", "id as sku_id")
    found = recommendations.block_pairs(interest).collect()
    assert sum(len(row.block) + len(row.other) for row in found) < 10 * 1000
    pairs = [(a, b) for row in found for a in row.block for b in row.other if a < b]
    assert len(pairs) == len(set(pairs)) == 1000 * 999 // 2


def test_order_status_history(spark, tables):
    periods = defaultdict(list)
    for entry, image in tables.changes():
        key, status = image.get("id"), image.get("order_status")
        if key is None or entry["op"] not in ("INSERT", "UPDATE", "DELETE"):
            continue
        current = periods[key][-1] if periods[key] and periods[key][-1][2] is None else None
        if current and (entry["op"] == "DELETE" or current[0] != status):
            current[2] = entry["executed_ms"]
            current = None
        if not current and entry["op"] != "DELETE":
            periods[key].append([status, entry["executed_ms"], None])
    want = {(key, i + 1, *period) for key, found in periods.items() for i, period in enumerate(found)}
    got = {tuple(row) for row in orders.order_status_history(spark, tables.base).selectExpr(
        "id", "period", "order_status", "unix_millis(valid_from)", "unix_millis(valid_to)").collect()}
    assert got == want


def test_alert_cancellations(spark, tables):
    """Apply the events in the order of arrival and watch every alert."""
    arrived = {row["topic_offset"]: row["arrived_ms"] for row in tables.rows("event_arrivals")}
    events = [row for row in tables.rows("event_logs", "topic_offset")
              if row["mid"] is not None and row["ts"] is not None and row["topic_offset"] in arrived
              and row["evid"] in ("coupon", "clickItem")]
    accounts, clicked, live, raised, want = defaultdict(set), set(), defaultdict(set), {}, set()
    for row in sorted(events, key=lambda row: (arrived[row["topic_offset"]], row["topic_offset"])):
        last, at = row["ts"] // 5000 * 5000, arrived[row["topic_offset"]]
        ended = set()
        for start in range(last - 295000, last + 5000, 5000):
            window, alert = (row["mid"], start), f"{row['mid']}_{(start + 300000) // 60000}"
            if row["evid"] == "clickItem":
                clicked.add(window)
                if window in live[alert]:
                    live[alert].remove(window)
                    ended.add(alert)
            elif row["uid"] is not None:
                accounts[window].add(row["uid"])
                if len(accounts[window]) >= 3 and window not in clicked:
                    if not live[alert]:
                        raised[alert] = at
                    live[alert].add(window)
        want |= {(alert, row["mid"], raised[alert], at, row["topic_offset"])
                 for alert in ended if not live[alert]}
    got = {tuple(row) for row in alerts.alert_cancellations(spark, tables.base).selectExpr(
        "alert_id", "mid", "unix_millis(raised_at)", "unix_millis(withdrawn_at)", "withdrawn_by"
    ).collect()}
    assert got == want


def test_latest_before_carries_states_over_gaps(spark):
    states = spark.createDataFrame(
        [("a", 5, 1, "old"), ("a", 5, 2, "tie"), ("a", 900, 3, "late"), (None, 1, 4, "none")],
        "key string, ts long, seq long, state string")
    rows = spark.createDataFrame(
        [(1, "a", 4), (2, "a", 5), (3, "a", 500), (4, "a", 900), (5, "a", 99999), (6, None, 5),
         (7, "b", 5), (8, "a", None)], "n int, key string, ts long")
    found = latest_before(rows, states, "key", ["state"], "seq", bucket_ms=10).collect()
    assert {row.n: row.state for row in found} == {
        1: None, 2: "tie", 3: "tie", 4: "late", 5: "late", 6: None, 7: None, 8: None}
