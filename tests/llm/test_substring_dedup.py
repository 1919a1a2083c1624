"""Repeated passages against a search through all windows."""

import random
import re

from shoppulse.llm.substring_dedup import factorize, remove_repeats

WINDOW = 13


def expected(docs):
    """Kept words of every ``(id, text)`` with distinct ids."""
    words = {key: re.findall(r"[^\x20\x09-\x0D]+", text or "") for key, text in docs}
    first = {}
    for key in sorted(words):
        for i in range(len(words[key]) - WINDOW + 1):
            first.setdefault(tuple(words[key][i:i + WINDOW]), key)
    out = {}
    for key, own in words.items():
        gone = set()
        for i in range(len(own) - WINDOW + 1):
            if first[tuple(own[i:i + WINDOW])] < key:
                gone.update(range(i, i + WINDOW))
        out[key] = (len(own), len(gone), [word for i, word in enumerate(own) if i not in gone])
    return out


def sample_docs():
    pick = random.Random(9)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of"] * 100
    passages = [pick.choices(vocabulary, k=pick.randint(12, 40)) for _ in range(12)]
    docs = [(0, None), (1, ""), (2, "one two"), (3, " ".join(["again"] * 40)),
            (4, " ".join(["again"] * 13)), (5, " ".join(["again"] * 12))]
    for key in range(6, 120):
        parts = [part for _ in range(pick.randint(1, 5))
                 for part in (pick.choices(vocabulary, k=pick.randint(0, 30)), pick.choice(passages))]
        docs.append((key, pick.choice([" ", "\n", "  "]).join(sum(parts, []))))
    # Periodic texts, in which one word group recurs in most windows.
    docs += [(200 + i, " ".join((["x"] * (i % 4) + list("abc"[:i % 3 + 1]) * 25)[i % 5:] + ["y"] * (i % 2)))
             for i in range(24)]
    pick.shuffle(docs)
    return docs


def test_equals_a_search_through_all_windows(spark):
    docs = sample_docs()
    table = spark.createDataFrame([(*doc, "x") for doc in docs],
                                  "doc_id long, text string, copy string")
    texts, wanted = dict(docs), expected(docs)
    for row in remove_repeats(table).collect():
        total, removed, kept = wanted[row.doc_id]
        assert (row.n_words, row.n_removed) == (total, removed)
        assert row.text == (" ".join(kept) if removed else texts[row.doc_id])


def test_factors_name_a_document_that_holds_them(spark):
    docs = sample_docs()
    words = {key: (text or "").split() for key, text in docs}
    for row in factorize(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        for factor in row.factors or ():
            own = words[row.doc_id][factor.start:factor.start + factor.words]
            ref = words[factor.ref_id]
            places = {tuple(ref[i:i + WINDOW]) for i in range(len(ref) - WINDOW + 1)}
            assert len(own) >= WINDOW and factor.ref_id < row.doc_id
            assert {tuple(own[i:i + WINDOW]) for i in range(len(own) - WINDOW + 1)} <= places


def test_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(20)))
    rows = [(1, text), (1, text), (1, text + " x"), (None, text), (2, text)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in found) == [
        (0, 0), (1, 0), (1, 0), (1, 0), (2, 20)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_extra_columns_of_any_name_stay(spark):
    text = " ".join(f"word{i}" for i in range(20))
    rows = [(1, text, "a", "b", 1, "c"), (2, text, "d", None, 2, "e"), (2, "short", "f", "g", 3, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, copy string, id int, row string")
    found = remove_repeats(docs).orderBy("id").collect()
    assert [(row._id, row["copy"], row.id, row.row) for row in found] == [row[2:] for row in rows]
    assert [row.n_removed for row in found] == [0, 20, 0]


def test_ids_may_be_strings(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([("b", text), ("a", "x " + text + " y"), ("c", "z " + text)],
                                 "doc_id string, text string")
    assert {row.doc_id: row.n_removed for row in remove_repeats(docs).collect()} == {
        "a": 0, "b": 30, "c": 30}
