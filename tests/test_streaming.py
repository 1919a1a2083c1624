"""A small startup stream in several files gives the batch result, also after a replay."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from shoppulse.operators import activity as A
from shoppulse.plans import activity as PA
from shoppulse.plans import orders
from shoppulse.session import run_dir
from shoppulse.sources import topics
from shoppulse.sources.tables import read_landing_stream
from shoppulse.streaming import jobs

SCHEMA = ("topic_offset long, type string, mid string, uid string, appid string, area string, "
          "os string, ch string, vs string, ts long")
DAY = 1741132800000
NAMES = [c.split()[0] for c in SCHEMA.split(", ")]
ARROW = pa.schema([(n, pa.int64() if n in ("topic_offset", "ts") else pa.string()) for n in NAMES])


def _row(offset, mid, uid, ts):
    return (offset, "startup", mid, uid, "shop", "x", "ios", "c", "1.0", ts)


# Startups are made up for the test; the last file holds late and repeated rows.
FILES = [
    [_row(0, "m1", "u1", DAY + 3_600_000), _row(1, "m2", "u2", DAY + 7_200_000)],
    [_row(2, "m1", "u3", DAY + 60_000), _row(3, "m3", None, DAY - 1000)],
    [_row(4, "m2", "u2", DAY + 86_400_000 + 5), _row(1, "m2", "u2", DAY + 7_200_000),
     _row(5, None, "u9", DAY), _row(6, "m1", "u1", None)],
]


def _key(rows):
    return sorted((r["log_date"].isoformat(), r["mid"], r["ts"], r["uid"]) for r in rows)


def test_dau_stream_equals_batch_and_replay_changes_nothing(spark, tmp_path):
    work = run_dir(spark, "stream-test")
    table = PA.dau_table(spark, f"{work}/dau")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for i, rows in enumerate(FILES):
        pq.write_table(pa.Table.from_pylist([dict(zip(NAMES, r)) for r in rows], ARROW),
                       f"{landing}/f{i}.parquet")
    stream = read_landing_stream(spark, landing, SCHEMA, max_files_per_trigger=1)
    jobs.start(stream, jobs.dau_writer(table), f"{work}/checkpoint",
               trigger={"availableNow": True}).awaitTermination()
    got = _key(table.read().collect())
    want = _key(A.first_startup_per_day(
        spark.createDataFrame([r for f in FILES for r in f], SCHEMA)).collect())
    assert got == want
    assert ("2025-03-04", "m3", DAY - 1000, None) in got
    writer = jobs.dau_writer(table)
    writer(spark.createDataFrame(FILES[1], SCHEMA), 1)
    assert _key(table.read().collect()) == want


def test_late_and_future_rows_count_once(spark, tmp_path):
    """Rows ten days late and one dated in the future, and a batch that is run twice."""
    from shoppulse.streaming import jobs
    day = 86_400_000
    kind = "topic_offset long, type string, mid string, uid string, appid string, area string, " \
           "os string, ch string, vs string, ts long"

    def startups(*rows):
        return spark.createDataFrame([(i, "startup", mid, "1", *["x"] * 5, at * day + 5)
                                      for i, (mid, at) in enumerate(rows)], kind)

    write = jobs.dau_dedup_writer(f"{tmp_path}/seen")
    write(startups(("a", 20000), ("a", 20000), ("b", 29000)), 0)
    for _ in range(2):
        write(startups(("a", 19990), ("a", 20000), ("c", 20000)), 1)
    write(startups(("a", 19990), ("b", 29000)), 2)
    found = spark.read.parquet(f"{tmp_path}/seen").selectExpr("mid", "int(ts div 86400000)").collect()
    assert sorted(map(tuple, found)) == [("a", 19990), ("a", 20000), ("b", 29000), ("c", 20000)]

    entry = "entry_id long, log_file string, database string, table_name string, " \
            "entry_type string, op string, executed_ms long, rows array<map<string,string>>"

    def entries(*rows):
        return spark.createDataFrame([(key, "f", "shop", "order_info", "ROWDATA", "INSERT",
                                       at * day, [{"id": str(key)}]) for key, at in rows], entry)

    write = jobs.cdc_writer(f"{tmp_path}/orders")
    write(entries((1, 20000), (2, 29000)), 0)
    write(entries((3, 19990), (1, 20000)), 1)
    found = spark.read.parquet(f"{tmp_path}/orders").collect()
    assert sorted(row.entry_id for row in found) == [1, 2, 3]


def test_sale_detail_follows_the_latest_insert_of_an_order(spark):
    """An order inserted again with another buyer and day, before and after its lines arrive."""
    work = run_dir(spark, "sale-detail-test")
    users = spark.createDataFrame([(1, "F", None, "1"), (2, "M", None, "2")],
                                  "user_id long, gender string, birthday date, user_level string")
    skus = spark.createDataFrame([(7, 70)], "sku_id long, tm_id long")
    lines = spark.createDataFrame([(11, 5, 7, "red cup", 2), (12, 6, 7, "red cup", 1)],
                                  "detail_id long, order_id long, sku_id long, sku_name string, "
                                  "sku_num long").selectExpr("*", "cast(3 as decimal(16,2)) order_price")

    def inserts(*rows):
        return spark.createDataFrame(
            [(key, "f", "shop", "order_info", "ROWDATA", "INSERT", 0,
              [{"id": order, "user_id": user, "province_id": "1", "create_time": f"{day} 10:00:00"}])
             for key, order, user, day in rows],
            "entry_id long, log_file string, database string, table_name string, entry_type string, "
            "op string, executed_ms long, rows array<map<string,string>>")

    heads = jobs.order_heads_table(spark, f"{work}/heads")
    detail = jobs.sale_detail_table(spark, f"{work}/detail")
    orders = jobs.heads_writer(f"{work}/lines", heads, detail, users, skus, spark)
    orders(inserts((1, "5", "2", "2025-03-04"), (2, "6", "1", "2025-03-04")), 0)
    jobs.lines_writer(f"{work}/lines", heads, detail, users, skus)(lines, 0)
    orders(inserts((3, "5", "1", "2025-03-05")), 1)
    orders(inserts((4, "6", "2", "unreadable")), 2)
    found = detail.read().selectExpr("order_detail_id", "user_id", "string(dt)").collect()
    assert sorted(map(tuple, found)) == [(11, "1", "2025-03-05"), (12, "2", None)]


def test_order_totals_follow_an_order_to_another_day(spark):
    """Orders inserted again with another day or hour, or with an unreadable time."""
    work = run_dir(spark, "totals-test")

    def inserts(*rows):
        return spark.createDataFrame(
            [(key, "f", "shop", "order_info", "ROWDATA", "INSERT", 0,
              [{"id": order, "total_amount": "2.5", "create_time": at}]) for key, order, at in rows],
            "entry_id long, log_file string, database string, table_name string, entry_type string, "
            "op string, executed_ms long, rows array<map<string,string>>")

    table = orders.order_table(spark, f"{work}/orders")
    totals = jobs.order_totals_table(spark, f"{work}/totals")
    write = jobs.order_totals_writer(table, totals)
    batches = [inserts((1, "a", "2025-03-04 10:00:00"), (2, "b", "2025-03-04 10:30:00"),
                       (3, "c", "2025-03-04 12:00:00")),
               inserts((4, "a", "2025-03-05 09:00:00"), (5, "c", "2025-03-04 13:00:00")),
               inserts((6, "b", "unreadable"))]
    for i in (0, 1, 1, 2):
        write(batches[i], i)
    found = totals.read().selectExpr("string(create_date)", "create_hour", "order_count").collect()
    assert sorted(map(tuple, found)) == [("2025-03-04", "13", 1), ("2025-03-05", "09", 1)]
    assert [row.id for row in table.read(["2025-03-04"]).collect()] == ["c"]
    table.compact()
    assert sorted(row.id for row in table.read().collect()) == ["a", "c"]
    assert table.stored().count() == 2


def test_a_new_topic_reader_starts_at_the_end_and_goes_on_from_there(spark):
    work = run_dir(spark, "topic-test")
    folder, checkpoint = f"{work}/topics", f"{work}/checkpoint"

    def publish(portion, *values):
        topics.publish(spark.createDataFrame([("t", v) for v in values] + [("other", "x")],
                                             "topic string, value string"), folder, portion)

    def read():
        records = topics.read_published(spark, folder, checkpoint, ["t"])
        jobs.start(records, lambda df, i: jobs.write_batch_folder(df, f"{work}/out", i), checkpoint,
                   trigger={"availableNow": True}).awaitTermination()
        return sorted(row.value for row in spark.read.schema("value string").parquet(f"{work}/out")
                      .collect())

    publish(0, "before")
    assert read() == []
    publish(1, "a", "a")
    publish(1, "repeated batch")
    assert read() == ["a", "a"]
    publish(2, "b")
    publish(3, "c")
    assert read() == read() == ["a", "a", "b", "c"]


def test_a_portion_is_published_in_few_files_however_many_tasks_made_it(spark):
    folder = f"{run_dir(spark, 'topic-files')}/topics"
    records = spark.range(0, 1000, 1, 40).selectExpr("'t' as topic", "cast(id as string) as value")
    topics.publish(records, folder, 0)
    published = spark.read.text(folder)
    assert len(published.inputFiles()) == 1 and published.count() == 1000
