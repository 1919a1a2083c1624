"""Reports without SQL against plain-Python versions, on the tables with odd rows."""

import collections
import json
import os

import duckdb
import pytest

from shoppulse.plans import activity, alerts, changes, logs, orders, reports


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_account_rings(spark, odd):
    links = duckdb.sql(
        f"SELECT DISTINCT uid, mid FROM '{odd}/event_logs.parquet' WHERE evid = 'coupon' "
        "AND uid IS NOT NULL AND mid IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in links:
        parent[find(("u", u))] = find(("m", m))
    groups = collections.defaultdict(set)
    for u, m in links:
        groups[find(("u", u))].update([("u", u), ("m", m)])
    want = {}
    for members in groups.values():
        accounts = sorted(x[1] for x in members if x[0] == "u")
        devices = {x[1] for x in members if x[0] == "m"}
        for u in accounts:
            want[u] = (accounts[0], len(accounts), len(devices))
    got = {r.uid: (r.ring_id, r.ring_accounts, r.ring_devices)
           for r in alerts.device_account_components(spark, odd).collect()}
    assert got == want


def test_approx_dau_within_five_percent(spark, odd):
    valid = f"FROM '{odd}/startup_logs.parquet' WHERE mid IS NOT NULL AND ts IS NOT NULL"
    exact = dict(duckdb.sql(
        "SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER), count(DISTINCT mid) "
        f"{valid} GROUP BY 1").fetchall())
    exact[None] = duckdb.sql(f"SELECT count(DISTINCT mid) {valid}").fetchall()[0][0]
    est = {r.log_date: r.dau_estimate for r in activity.approx_dau_range(spark, odd).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_after_images(spark, odd):
    rows = duckdb.sql(
        f"SELECT DISTINCT ON (entry_id) entry_id, table_name, op, rows FROM '{odd}/order_changes.parquet' "
        "WHERE database = 'shop' AND entry_type = 'ROWDATA'").fetchall()
    want = {(e, i): (t, op, dict(m)) for e, t, op, rs in rows for i, m in enumerate(rs)}
    got = {(r.entry_id, r.row_index): (r.table_name, r.op, json.loads(r.image))
           for r in changes.cdc_after_image(spark, odd).collect()}
    assert got == want


def _lines(odd):
    return duckdb.sql(f"SELECT line_id, received_ms, body FROM '{odd}/log_lines.parquet'").fetchall()


def _object(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_log_intake_route_and_startups(spark, odd):
    lines = _lines(odd)
    objects = {i: _object(b) for i, _, b in lines}
    got = {r.line_id: r.is_valid for r in logs.log_intake(spark, odd).collect()}
    assert got == {i: o is not None for i, o in objects.items()}
    route = {i: "startup" if o.get("type") == "startup" else "event"
             for i, o in objects.items() if o is not None}
    assert {r.line_id: r.topic for r in logs.log_route(spark, odd).collect()} == route
    counts = {r.topic: r.record_count for r in logs.topic_sink(spark, odd).collect()}
    assert counts == dict(collections.Counter(route.values()))
    mids = {}
    for i, o in objects.items():
        if o is not None and route[i] == "startup" and o.get("mid") not in (None, ""):
            mid = o["mid"]
            mids[i] = mid if isinstance(mid, str) else json.dumps(mid)
    assert {r.line_id: r.mid for r in logs.parse_startup(spark, odd).collect()} == mids


def test_stamp_keeps_every_other_field_exactly(spark, odd):
    lines = {i: (ms, b) for i, ms, b in _lines(odd)}
    for r in logs.log_stamp(spark, odd).collect():
        ms, body = lines[r.line_id]
        want = json.loads(body, parse_float=str, parse_int=str)
        want["ts"] = str(ms)
        assert json.loads(r.value, parse_float=str, parse_int=str) == want


def test_parse_event_reads_fields_as_text(spark, odd):
    lines = _lines(odd)
    want = {}
    for i, _, body in lines:
        o = _object(body)
        if o is None or o.get("type") == "startup" or o.get("mid") in (None, ""):
            continue
        item = o.get("itemid")
        want[i] = (o["mid"] if isinstance(o["mid"], str) else json.dumps(o["mid"]),
                   None if item is None else (item if isinstance(item, str) else json.dumps(item)))
    got = {r.line_id: (r.mid, r.itemid) for r in logs.parse_event(spark, odd).collect()}
    assert got == want


def test_archive_holds_each_stamped_log_once_and_rewrites_the_same(spark, odd, tmp_path):
    folder = str(tmp_path / "archive")
    counts = {r.log_date: r.line_count for r in logs.log_archive(spark, odd, folder).collect()}
    stamped = {r.value for r in logs.log_stamp(spark, odd).collect()}
    archived = [r.value for r in spark.read.text(folder).collect()]
    assert sorted(archived) == sorted(r.value for r in logs.log_stamp(spark, odd).collect())
    assert set(archived) == stamped and sum(counts.values()) == len(archived)
    again = {r.log_date: r.line_count for r in logs.log_archive(spark, odd, folder).collect()}
    assert again == counts


def test_hourly_maps_equal_hourly_reports(spark, odd):
    maps = {r.metric: r.hours for r in reports.hourly_map(spark, odd).collect()}
    dau = {r.log_hour: float(r.dau) for r in activity.dau_hourly(spark, odd).collect()}
    amounts = {r.create_hour: float(r.order_amount or 0)
               for r in orders.order_amount_hourly(spark, odd).collect()}
    assert maps == {"dau": dau, "order_amount": amounts}
