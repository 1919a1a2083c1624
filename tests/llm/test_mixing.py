"""The mixed order keeps every row and stays within one block of its targets."""

from fractions import Fraction

from pyspark.sql import functions as F

from shoppulse.llm.mixing import in_mixed_order, mix


def blocks_in_order(rows):
    """The source of each block, by block number."""
    found = {}
    for row in rows:
        assert found.setdefault(row.mix_block, row.source) == row.source
    assert sorted(found) == list(range(len(found)))
    return [found[i] for i in sorted(found)]


def test_every_source_is_less_than_a_block_from_its_target(spark):
    weights = {"a": 5, "b": 3, "c": 1, "d": 7}
    rows = [(i, source) for i, source in enumerate(
        source for source, part in weights.items() for _ in range(part * 12 * 4))]
    table = spark.createDataFrame(rows, "doc_id long, source string")
    order = blocks_in_order(mix(table, weights=weights, block_rows=4).collect())
    done = dict.fromkeys(weights, 0)
    for slot, source in enumerate(order, 1):
        done[source] += 1
        for name, part in weights.items():
            assert abs(done[name] - Fraction(part * slot, 16)) < 1


def test_rows_stay_whole_when_sources_run_out(spark):
    rows = [(i, "hot" if i < 2100 else None if i % 5 == 0 else f"s{i % 4}", i) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, mix_block int")
    mixed = mix(table.withColumnRenamed("mix_block", "part"), block_rows=7)
    found = mixed.collect()
    assert sorted((row.doc_id, row.source, row.part) for row in found) == rows
    order = blocks_in_order(found)
    assert len(order) == sum(-(-count // 7) for count in
                             (row["count"] for row in table.groupBy("source").count().collect()))
    assert [row.doc_id for row in in_mixed_order(mixed).collect()] == [
        row.doc_id for row in sorted(found, key=lambda row: (row.mix_block, row.mix_place))]


def test_ranks_agree_over_several_windows(spark, monkeypatch):
    from shoppulse.llm import mixing
    monkeypatch.setattr(mixing, "RANK_ROWS", 50)
    table = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("x").alias("source"))
    places = mix(table, block_rows=10).select("mix_block", "mix_place").distinct()
    assert places.count() == 1000
    assert mix(table.where("false")).count() == 0
