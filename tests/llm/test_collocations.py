"""Collocations against counting every phrase one by one."""

import random
import re
from collections import Counter, defaultdict

from shoppulse.llm.collocations import collocations, count_runs, fixed_phrases

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def pieces(text):
    for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
        yield re.findall(r"[^\x20\x09]+", piece)


def expected(docs, longest=3, least=10, most=2000):
    f, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for words in pieces(text):
            total[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = set()
    for lang, counts in f.items():
        good = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in good.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a
                   and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in good.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k,
                                         counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        rows |= {(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(found)[:most])}
    return rows


def rows_of(spark, docs, **options):
    table = spark.createDataFrame(docs, "text string, lang string")
    return {tuple(row)[:-1] for row in collocations(table, **options).collect()}


def made_up_texts():
    """Random words with some pairs and passages that return."""
    rng = random.Random(11)
    words = [f"W{i}" for i in range(30)] + ["é", " ", "a\x1cb"]
    fixed = ["new york", "in new york city", "as a matter of fact we know this", "x x x x"]
    docs = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(25)]
        text = "".join(part + rng.choice([" ", "  ", "\t", ". ", ",", "\n"][:6 if i % 3 else 2])
                       for part in parts)
        docs.append((text, rng.choice(["en", "de", None])))
    return docs + [(None, "en"), ("", None), (" ., ", "fr"), ("word " * 3000, "fr")]


def test_equals_counting_every_phrase(spark):
    docs = made_up_texts()
    want = expected(docs)
    assert len(want) > 50
    assert rows_of(spark, docs) == want
    assert rows_of(spark, docs, most=5, longest=4) == expected(docs, most=5, longest=4)


def test_paths_are_joined_to_whole_passages(spark):
    docs = [("so be it as a matter of fact. we know", "en")] * 6 + [("a matter of taste", "en")] * 5
    runs = count_runs(spark.createDataFrame(docs, "text string, lang string"), 3, 2)
    found = {row.run.strip(): row.fixed_phrase for row in fixed_phrases(runs).collect()}
    # 'a matter' and 'matter of' also stand in the other text, so the path ends before them.
    assert found == {run: "so be it as a matter" for run in (
        "so be it", "be it as", "it as a", "as a matter")}


def test_no_rows(spark):
    assert rows_of(spark, []) == set()
    assert rows_of(spark, [("a b", "en")]) == set()
