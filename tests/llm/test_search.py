"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoppulse.llm import search

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def ranked(docs, queries, k):
    """All scores of every document, worked out one by one."""
    held = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(term for _, counts in held for term in counts)
    rows = set()
    for query, text in queries:
        scored = []
        for key, counts in held:
            m = 100 - 25 + (25 * sum(counts.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1000000000 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in terms(text) if counts[t])
            if score > 0:
                scored.append((-score, key))
        rows |= {(query, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scored)[:k])}
    return rows


def found(spark, docs, queries, k=20):
    index = search.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    asked = spark.createDataFrame(queries, "item_id long, text string")
    return {tuple(row) for row in search.search(index, asked, k=k).collect()}


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with frequent and rare words, copies and texts without terms."""
    rng = random.Random(3)
    words = [f"W{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    draw = [words[min(399, int(rng.paretovariate(0.6)) - 1)] for _ in range(40000)]
    docs, at = [(10, None), (11, ""), (12, " .,-! ")], 0
    for key in range(100, 900):
        size = rng.choice([1, 5, 30, 90])
        docs.append((key, rng.choice([" ", "-", "\t"]).join(draw[at:at + size])))
        at += size
    docs += [(key + 2000, text) for key, text in docs[50:80]]
    rng.shuffle(docs)
    queries = [(i, " ".join(rng.choices(words, k=12) + rng.choices(draw, k=12)))
               for i in range(25)]
    return docs, queries + [(90, None), (91, "unseen"), (92, "w1 w1 W1")]


def test_equals_scoring_every_document(spark, corpus):
    docs, queries = corpus
    assert found(spark, docs, queries) == ranked(docs, queries, 20)


def test_equals_it_over_many_windows(corpus, monkeypatch):
    docs, queries = corpus
    monkeypatch.setattr(search, "FIRST_WINDOW", 16)
    writer = search.SegmentWriter()
    for key, text in docs:
        writer.add(key, text)
    rows = {row.term: row for row in writer.rows(0, pa.int64()).to_pandas().itertuples()}
    whole = rows[""]

    def norm(lengths):
        return 75 + 25 * lengths * whole.docs // whole.occurrences

    norms = norm(np.frombuffer(whole.shortest, np.uint32).astype(np.int64))
    got = set()
    for query, text in queries:
        lists = [(search.Postings(rows[term], math.floor(1000 * math.log(
            (2 * whole.docs + 2) / (2 * rows[term].docs + 1))), norms, norm), times)
            for term, times in Counter(terms(text)).items() if term in rows]
        places, scores = search.best_of_segment(lists, len(norms), 3)
        got |= {(query, i + 1, whole.ids[at], score)
                for i, (at, score) in enumerate(zip(places, scores))}
    assert got == ranked(docs, queries, 3)


def test_most_blocks_stay_compressed(corpus, monkeypatch):
    """A rare word decides the best documents, so a frequent word's blocks are not read."""
    writer = search.SegmentWriter()
    for key in range(40000):
        writer.add(key, "often rare rare" if key < 30 else "often seldom")
    norms = np.full(40000, 100)
    rows = {row.term: row for row in writer.rows(0, pa.int64()).to_pandas().itertuples()}
    lists = [(search.Postings(rows[term], weight, norms, lambda n: 75 + 0 * n), 1)
             for term, weight in (("often", 1), ("rare", 5000))]
    read = []
    plain = search.Postings.read
    monkeypatch.setattr(search.Postings, "read",
                        lambda self, low, high: read.append(high - low) or plain(self, low, high))
    places, _ = search.best_of_segment(lists, 40000, 20)
    assert list(places) == list(range(20))
    assert sum(read) < 20


def test_odd_rows(spark):
    docs = [(1, "a b"), (1, "a b"), (None, "a"), (2, "c " * 70000)]
    got = found(spark, docs, [(7, "a"), (None, "a"), (8, "c")])
    assert {row[:3] for row in got} == {(7, 1, 1), (7, 2, 1), (8, 1, 2)}
    assert found(spark, [], [(7, "a")]) == set()
    assert found(spark, docs, []) == set()
