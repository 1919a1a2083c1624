"""Nearest neighbours against a full scan."""

import numpy as np

from shoppulse.llm import ann
from shoppulse.llm.ann import nearest


def test_recall_and_exact_scores(spark):
    rows = np.random.default_rng(3).normal(size=(3000, 32))
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)],
                                  "vec_id long, embedding array<float>")
    rows = rows.astype(np.float32).astype(float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    found = nearest(table, table.where("vec_id % 50 = 0")).collect()
    assert len(found) == 60 * 5
    hits = 0
    for row in found:
        alike = rows @ rows[row.query_id]
        assert abs(alike[row.vec_id] - row.score) < 1e-12 and row.vec_id != row.query_id
        alike[row.query_id] = -2
        hits += row.vec_id in np.argsort(-alike)[:5]
    assert hits >= 0.9 * len(found)


def test_copies_ties_and_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    odd = [(90, None), (91, [0.0, 0.0]), (92, [1.0, None]), (93, [nan, 1.0]), (94, [inf, 1.0]),
           (95, []), (96, [1.0, 2.0, 3.0]), (None, [1.0, 0.0])]
    rows = [(i, [1.0, 0.0]) for i in range(20)] + [(50, [0.0, 1.0]), (51, [2.0, 0.0])] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id in (0, 19, 50, 90, 91, 92)")).collect()
    near = {key: [row.vec_id for row in sorted(found, key=lambda row: row["rank"])
                  if row.query_id == key] for key in (0, 19, 50)}
    assert near == {0: [1, 2, 3, 4, 5], 19: [0, 1, 2, 3, 4], 50: [0, 1, 2, 3, 4]}
    assert len(found) == 15


def test_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    pair = spark.createDataFrame([(0, [1.0, 1.0]), (1, [1.0, 0.0])], kind)
    assert [(row.query_id, row.vec_id) for row in nearest(pair, pair.where("vec_id = 0")).collect()
            ] == [(0, 1)]
    assert nearest(pair.where("false"), pair).count() == 0
    alone = pair.where("vec_id = 0")
    assert nearest(alone, alone).count() == 0


def test_queries_near_a_short_list_search_further_ones(spark, monkeypatch):
    monkeypatch.setattr(ann, "centroids", lambda sample, count: np.eye(2))
    monkeypatch.setattr(ann, "probes_for", lambda *args: 1)
    rows = [(i, [1.0, i / 100]) for i in range(40)] + [(40 + i, [i / 100, 1.0]) for i in range(3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = ann.nearest(table, table.where("vec_id >= 40")).where("query_id = 40").orderBy("rank")
    assert [row.vec_id for row in found.collect()] == [41, 42, 39, 38, 37]
