"""The hidden Markov model against plain recursions and on texts it has not seen."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shoppulse.llm import hidden_markov as hmm


def made_up_texts(count, seed):
    """Sentences in two made-up languages whose nouns and verbs take turns."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        lang = rng.choice("ab")
        texts.append(" ".join(f"{lang}{'nv'[i % 2]}{int(rng.paretovariate(1.5))}".title()
                              for i in range(rng.randrange(1, 40))))
    return texts


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def trained(spark):
    texts = made_up_texts(400, 1) + [None, "", "rare1 rare2 rare2"]
    return texts, hmm.train(table(spark, texts))


def tokens(text):
    return [*(text or "").lower().split(), ""]


def test_scores_equal_a_plain_recursion(spark, trained):
    texts, model = trained
    counts = Counter(token for text in texts for token in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    new = made_up_texts(30, 2) + [None, "", "never seen", "rare2 rare9", "An1 " * 300]
    rows = {row.doc_id: row for row in hmm.score(table(spark, new), model).collect()}
    assert len(rows) == len(new)
    for key, text in enumerate(new):
        state, logs = model.start, 0.0
        for i, token in enumerate(tokens(text)):
            number = model.numbers[token.encode()]
            symbol = int(model.symbols_of(np.array([number]))[0])
            state = (state @ model.moves if i else state) * model.emits[symbol]
            if symbol < hmm.CLASSES:
                logs += math.log10((counts[token] + 0.5) / model.class_sizes[symbol])
            logs += math.log10(state.sum())
            state = state / state.sum()
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1)))
                   for t in tokens(text))
        row = rows[key]
        assert (row.n_tokens, row.n_known) == (
            len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)))
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(logs)


def test_unlisted_words_are_joined_in(spark, monkeypatch):
    monkeypatch.setattr(hmm, "OWN_WORDS", 50)
    monkeypatch.setattr(hmm, "LISTED_WORDS", 100)
    texts = made_up_texts(400, 1)
    model = hmm.train(table(spark, texts), rounds=1)
    counts = Counter(token for text in texts for token in tokens(text))
    assert 0 < len(model.numbers) < len(counts) and len(model.shares) > hmm.CLASSES
    total, distinct = sum(counts.values()), len(counts)
    new = made_up_texts(40, 3)
    for row in hmm.score(table(spark, new), model).collect():
        known = [t for t in tokens(new[row.doc_id]) if counts[t]]
        assert (row.n_tokens, row.n_known) == (len(tokens(new[row.doc_id])), len(known))
        assert row.base_score == pytest.approx(sum(
            math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1)))
            for t in tokens(new[row.doc_id])))


def test_training_finds_the_order_of_words(spark, trained):
    _, model = trained
    new = made_up_texts(200, 5)
    rows = hmm.score(table(spark, new), model).collect()
    gain = sum(row.score - row.base_score for row in rows) / sum(row.n_tokens for row in rows)
    assert gain > 0.2  # without states it would be about 0


def test_each_round_makes_the_training_texts_more_probable(trained):
    texts, model = trained
    from dataclasses import replace
    chance = np.random.default_rng(1)
    emits = model.shares[:, None] * chance.uniform(0.5, 1.5, model.emits.shape)
    current = replace(model, emits=emits / emits.sum(axis=0),
                      moves=np.full_like(model.moves, 1 / len(model.start)))
    logs = []
    for _ in range(6):
        (_, numbers, lengths), = hmm._batches(texts, current)
        logs.append(np.log10(hmm.Recursion(current, current.symbols_of(numbers), lengths)
                             .forward()).sum())
        hmm._improve(current, *hmm.expected_counts(texts, current))
    assert logs == sorted(logs)


def test_no_training_texts_and_odd_rows(spark):
    model = hmm.train(table(spark, []))
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = hmm.score(docs, model).collect()
    assert sorted((row.doc_id or 0, row.n_tokens, row.n_known) for row in rows) == [
        (0, 1, 0), (1, 3, 0), (1, 3, 0)]
    assert all(math.isfinite(row.score) for row in rows)
    assert hmm.score(docs.limit(0), model).collect() == []


def test_every_round_learns_from_every_text(spark, monkeypatch):
    seen = []
    improve = hmm._improve
    monkeypatch.setattr(hmm, "_improve", lambda model, start, moves, emits: (
        seen.append(start.sum()), improve(model, start, moves, emits)))
    hmm.train(table(spark, made_up_texts(3000, 7)))
    assert len(seen) > 1 and seen == pytest.approx([3000] * len(seen))


def test_texts_of_like_lengths_are_worked_on_together(trained, monkeypatch):
    _, model = trained
    monkeypatch.setattr(hmm, "BATCH_TOKENS", 1000)
    rows = pd.DataFrame({"text": [None] + ["a b c " * (100 if i % 200 == 0 else 1) for i in range(2000)]})
    batches = list(hmm.encoded(hmm.longest_first(rows)["text"], model))
    assert sum(len(lengths) for _, lengths in batches) == len(rows)
    # The longest text of a batch fixes the number of its steps.
    steps = sum(int(lengths.max()) for _, lengths in batches)
    assert steps < 0.5 * sum(int(lengths.max()) for _, lengths in hmm.encoded(rows["text"], model))
