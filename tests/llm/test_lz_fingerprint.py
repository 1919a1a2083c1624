"""Phrase fingerprints, and the pairing of neighbours over several tasks."""

from shoppulse.llm import lz_fingerprint as lz


def test_likeness_follows_shared_text():
    one = " ".join(f"word{i * 37 % 101}" for i in range(400))
    other = " ".join(f"term{i * 53 % 97}x" for i in range(400))
    first = lz.text_fingerprint(one)
    assert lz.likeness(first, lz.text_fingerprint(one)) == 1
    edited = lz.likeness(first, lz.text_fingerprint(one[:2500] + other[:300]))
    assert edited > 0.5 > 0.35 > lz.likeness(first, lz.text_fingerprint(other))
    assert lz.text_fingerprint(None) == lz.text_fingerprint("") != lz.text_fingerprint("a")


def test_phrases_of_a_text():
    phrases = set()
    assert lz.parse("abababaab", phrases) == "ab"
    assert phrases == {"a", "b", "ab", "aba"}
    cut = set()
    rest = lz.parse("abcab", cut)
    lz.parse("cabab", cut, rest)
    whole = set()
    lz.parse("abcabcabab", whole)
    assert cut == whole


def test_every_text_meets_the_next_one(spark):
    texts = {i: "" if i % 7 == 0 else f"é{i} text " * (i % 5) for i in range(60)}
    rows = [(i, text or None, "x") for i, text in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, tail string").repartition(5)
    found = {row.doc_id: row for row in lz.compare_edited(table).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        other = texts[(i - 1) % 60]
        cut = len(text) // 3
        edited = text[:len(text) - cut] + other[:cut]
        row = found[i]
        own = lz.text_fingerprint(text)
        assert (row.n_chars, row.edited_text, row.fingerprint) == (len(text), edited, own)
        assert row.edited_fingerprint == lz.text_fingerprint(edited)
        assert row.near_edited == lz.likeness(own, lz.text_fingerprint(edited))
        assert row.near_next == lz.likeness(own, lz.text_fingerprint(other))


def test_lone_and_repeated_rows(spark):
    kind = "doc_id long, text string"
    lone = lz.compare_edited(spark.createDataFrame([(1, "abcdef")], kind)).collect()
    assert [(row.edited_text, row.near_next) for row in lone] == [("abcdab", 1.0)]
    rows = spark.createDataFrame([(1, "b"), (1, "b"), (None, "c"), (2, None)], kind)
    assert lz.compare_edited(rows).count() == 4
    assert lz.compare_edited(rows.where("false")).count() == 0
