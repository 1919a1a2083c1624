"""Keyed tables: idempotent batches, compaction and backfill keep readers right."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shoppulse.plans.keyed_table import KeyedTable
from shoppulse.plans.maintenance import compact_closed_days, keys_per_day
from shoppulse.session import run_dir


def _table(spark):
    return KeyedTable(spark, run_dir(spark, "kt-test"), keys=["log_date", "mid"],
                      order_cols=["ts"], keep="first", partition_col="log_date")


def _rows(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), m, ts) for d, m, ts in rows], "log_date date, mid string, ts long")


def _read(table):
    return sorted((r["log_date"].isoformat(), r["mid"], r["ts"]) for r in table.read().collect())


def test_rewritten_batch_leaves_table_unchanged(spark):
    table = _table(spark)
    table.write_batch(_rows(spark, [("2025-03-01", "a", 5), ("2025-03-01", "b", 7)]), 0)
    table.write_batch(_rows(spark, [("2025-03-01", "a", 3), ("2025-03-02", "a", 9)]), 1)
    before = _read(table)
    table.write_batch(_rows(spark, [("2025-03-01", "a", 3), ("2025-03-02", "a", 9)]), 1)
    table.write_batch(spark.createDataFrame([], "log_date date, mid string, ts long"), 2)
    assert _read(table) == before == [("2025-03-01", "a", 3), ("2025-03-01", "b", 7),
                                      ("2025-03-02", "a", 9)]


def test_compaction_keeps_what_readers_see(spark):
    table = _table(spark)
    table.write_batch(_rows(spark, [("2025-03-01", "a", 5), ("2025-03-02", "b", 7)]), 0)
    table.write_batch(_rows(spark, [("2025-03-01", "a", 2), ("2025-03-02", "b", 8)]), 1)
    before = _read(table)
    assert compact_closed_days(table) == ["2025-03-01"]
    assert _read(table) == before
    stored = table.stored(["2025-03-01"]).count()
    assert stored == 1
    assert {(r["day"].isoformat(), r["keys"]) for r in keys_per_day(table, "dau").collect()} == {
        ("2025-03-01", 1), ("2025-03-02", 1)}


def test_backfill_replaces_all_days(spark):
    table = _table(spark)
    table.write_batch(_rows(spark, [("2025-03-01", "a", 5), ("2025-03-02", "b", 7)]), 0)
    table.replace_all(_rows(spark, [("2025-03-02", "c", 1)]))
    assert _read(table) == [("2025-03-02", "c", 1)]


def test_day_read_touches_only_that_partition(spark):
    table = _table(spark)
    table.write_batch(_rows(spark, [("2025-03-01", "a", 5), ("2025-03-02", "b", 7)]), 0)
    paths = table.visible_paths(["2025-03-02"])
    assert len(paths) == 1 and "log_date=2025-03-02" in paths[0]
    files = table.stored(["2025-03-02"]).select(F.input_file_name()).collect()
    assert all("log_date=2025-03-02" in r[0] for r in files)


def test_tombstone_in_another_partition_hides_older_version(spark):
    table = KeyedTable(spark, run_dir(spark, "kt-tomb"), keys=["id"], order_cols=["seq"],
                       keep="last", partition_col="day", tombstone_col="rejected")
    schema = "id string, seq long, day date, rejected boolean"
    table.write_batch(spark.createDataFrame(
        [("a", 1, dt.date(2025, 3, 1), False), ("b", 1, dt.date(2025, 3, 1), False)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 2, None, True)], schema), 1)
    assert sorted(r.id for r in table.read().collect()) == ["b"]
    compact_closed_days(table, through_day="2025-03-01")
    assert sorted(r.id for r in table.read().collect()) == ["b"]
    assert "rejected" not in table.read().columns


def test_batches_written_during_a_rewrite_are_kept(spark, monkeypatch):
    table = _table(spark)
    table.write_batch(_rows(spark, [("2025-03-01", "a", 5), ("2025-03-01", "b", 7)]), 0)
    plain = table._write

    def while_writing(rewrite, batch_id, *rows):
        """Another writer finishes a batch while the new generation is written."""
        def slow_write(df):
            monkeypatch.setattr(table, "_write", plain)
            table.write_batch(_rows(spark, rows), batch_id)
            plain(df)

        monkeypatch.setattr(table, "_write", slow_write)
        rewrite()

    while_writing(table.compact, 1, ("2025-03-01", "a", 3), ("2025-03-02", "n", 1))
    assert _read(table) == [("2025-03-01", "a", 3), ("2025-03-01", "b", 7), ("2025-03-02", "n", 1)]
    backfill = _rows(spark, [("2025-03-01", "a", 9)])
    while_writing(lambda: table.replace_all(backfill), 2, ("2025-03-03", "m", 1))
    assert _read(table) == [("2025-03-01", "a", 9), ("2025-03-03", "m", 1)]


def test_whole_table_upkeep_drops_tombstones_and_replaced_files(spark):
    for partition_col in ("day", None):
        table = KeyedTable(spark, run_dir(spark, "kt-upkeep"), keys=["id"], order_cols=["seq"],
                           keep="last", partition_col=partition_col, tombstone_col="gone")
        schema = "id string, seq long, day date, gone boolean"
        first = [(key, 1, dt.date(2025, 3, 1), False) for key in "abc"]
        table.write_batch(spark.createDataFrame(first, schema), 0)
        table.write_batch(spark.createDataFrame([("a", 2, None, True),
                                                 ("b", 2, dt.date(2025, 3, 2), False)], schema), 1)
        for _ in range(2):
            table.compact()
            assert sorted((r.id, r.seq) for r in table.read().collect()) == [("b", 2), ("c", 1)]
            assert table.stored().count() == 2
        table.write_batch(spark.createDataFrame(first, schema), 0)  # a batch that is run again
        assert sorted(r.id for r in table.read().collect()) == ["b", "c"]

        assert table.remove_replaced(keep_ms=3_600_000) == []
        other = KeyedTable(spark, table.root, keys=["id"], order_cols=["seq"], keep="last",
                           partition_col=partition_col, tombstone_col="gone")
        replaced = other.remove_replaced(keep_ms=0)
        assert replaced and all(os.path.exists(path.removeprefix("file:")) for path in replaced)
        assert table.remove_replaced(keep_ms=0) == []
        assert not any(os.path.exists(path.removeprefix("file:")) for path in replaced)
        assert sorted(r.id for r in table.read().collect()) == ["b", "c"]
