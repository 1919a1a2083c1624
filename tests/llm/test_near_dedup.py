"""Near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoppulse.llm import near_dedup
from shoppulse.llm.near_dedup import near_duplicates


def shingles(text):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(table))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def expected(docs):
    """Set size and least linked id of every ``(id, text)``."""
    sets = {key: shingles(text) for key, text in docs}
    group = {key: key for key in sets}

    def root(key):
        while group[key] != key:
            key = group[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {key: (len(sets[key]), root(key)) for key in keys}


def words(start, count):
    return " ".join(f"w{i * 7919 % 100003}" for i in range(start, start + count))


@pytest.fixture(scope="module")
def docs():
    base = words(0, 60)
    rows = [(1, base), (2, base.upper()), (3, base + " x y"), (4, words(500, 60)), (5, None),
            (6, ""), (7, " \n\t "), (8, "One two"), (9, "one  TWO"), (10, "two one"),
            (11, words(20, 60)), (12, words(4, 60)), (13, words(8, 60)), (14, words(900, 5000)),
            (15, words(900, 4990)), (16, "É one"), (17, "é one")]
    # A group of near copies larger than a small node, each differing in another word.
    long = words(2000, 80).split()
    return rows + [(100 + i, " ".join(long[:i] + [f"z{i}"] + long[i + 1:])) for i in range(50)]


def test_groups_equal_those_of_all_pairs(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in
             near_duplicates(table).collect()}
    assert found == expected(docs)


@pytest.mark.parametrize("large", [4096, 60])
def test_a_large_family_with_near_and_far_copies(spark, monkeypatch, large):
    """Far copies share nodes with the group but are linked with none or few of it."""
    monkeypatch.setattr(near_dedup, "LARGE_NODE", large)
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 40)
    chance, base = random.Random(3), words(0, 120).split()
    docs = []
    for i in range(160):
        copy = list(base)
        for at in chance.sample(range(120), chance.randint(1, 9)):
            copy[at] = f"z{i}x{at}"
        docs.append((i, " ".join(copy)))
    docs += [(200 + i, docs[3][1] + f" more{i}" * 12 + " end" * i) for i in range(3)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in
             near_duplicates(table).collect()}
    assert found == expected(docs)


def test_similar_pairs_stay_together_on_every_level(spark):
    """Pairs at a similarity of 0.75 that share only nodes which branch again."""
    chance, pairs = np.random.default_rng(7), 2000
    first = chance.integers(-2**31, 2**31, (pairs, near_dedup.PLACES))
    other = chance.integers(-2**31, 2**31, first.shape)
    second = np.where(chance.random(first.shape) < 0.75, first, other)
    tokens = spark.createDataFrame(
        [(2 * i + j, one[i].tolist()) for i in range(pairs) for j, one in enumerate((first, second))],
        "node long, tokens array<int>").checkpoint()
    cells = tokens.select("node", F.explode(F.sequence(F.lit(1), F.lit(near_dedup.TREES))).alias("cell"))
    for level in range(1, near_dedup.DEPTH + 1):
        cells = near_dedup._children(cells.join(tokens, "node"), level)
        shared = cells.groupBy("cell", F.expr("node div 2").alias("pair")).count().where("count = 2")
        cells = shared.select("cell", F.explode(F.expr("array(2 * pair, 2 * pair + 1)"))
                              .alias("node")).checkpoint()
        assert cells.select("node").distinct().count() / 2 >= 0.999 * pairs, level


def test_one_of_each_group_is_kept_and_odd_rows_stay(spark):
    rows = [(3, "a b c", 1), (2, "A B C", 2), (None, "a b c", 3), (None, None, 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, size int")
    found = {(row.doc_id, row.component_id, row.kept) for row in near_duplicates(table).collect()}
    assert found == {(3, 2, False), (2, 2, True), (None, None, True)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
