"""Language prediction: held-out accuracy, exact code lengths and odd rows."""

import math
import random

from pyspark.sql import functions as F

from shoppulse.llm.language_id import ORDER, held_out, identify, padded, train


def test_accuracy_on_documents_left_out(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn(
        "held", held_out(F.col("doc_id")))
    found = identify(docs.where("held and text rlike '[A-Za-z]'"), train(docs.where("not held")))
    right, total = found.select(F.count_if(F.expr("lang = lang_pred")), F.count("*")).first()
    assert total > 100 and right >= 0.97 * total


def test_code_lengths_follow_the_context_counts(spark):
    pick = random.Random(4)
    texts = [("".join(pick.choices("abc é", k=30)), lang) for lang in ("x", "y") for _ in range(4)]
    trees = train(spark.createDataFrame(texts, "text string, lang string"), least_count=1)
    counts = {}
    for text, lang in texts:
        data = padded(text).tobytes()
        for i in range(ORDER, len(data)):
            for size in range(ORDER + 1):
                seen = counts.setdefault((lang, data[i - size:i]), {})
                seen[data[i]] = seen.get(data[i], 0) + 1

    def bits(text, lang):
        data, total = padded(text).tobytes(), 0.0
        for i in range(ORDER, len(data)):
            for size in range(ORDER, -1, -1):
                seen = counts.get((lang, data[i - size:i]), {})
                both = sum(seen.values()) + len(seen)
                if data[i] in seen:
                    total -= math.log2(seen[data[i]] / both)
                    break
                total -= math.log2(len(seen) / both) if seen else 0
            else:
                total += 8
        return total

    for text in ("abc", "cab é zz", "é" * 9):
        for lang, found in zip(trees.languages, trees.code_lengths(text)):
            assert abs(found - bits(text, lang)) < 1e-3


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 1), (2, "der Hund und die Katze", "de", 1),
            (3, None, "en", 1), (4, "12 !?", None, 1), (5, "", "en", 1), (6, "the dog", None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_score int")
    found = {row.doc_id: row for row in identify(table, train(table, least_count=1)).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= row.lang_score <= 1 for row in found.values())
    empty = table.where("false")
    assert {row.lang_pred for row in identify(table, train(empty)).collect()} == {"und"}
    assert identify(empty, train(table)).count() == 0


def test_copies_do_not_shrink_the_sample(spark):
    texts = [("de", f"der Hund und die Katze {i}") for i in range(30)]
    texts += [("en", f"the dog with the cat {i}") for i in range(30)]
    docs = spark.createDataFrame(texts, "lang string, text string")
    copied = docs.crossJoin(spark.range(500)).drop("id")
    trees = train(copied, sample_docs=30)
    one = train(docs, sample_docs=30)
    for _, text in texts:
        assert (trees.code_lengths(text) == one.code_lengths(text)).all()
