"""A hidden Markov language model, trained by Baum-Welch over the partitions of a corpus.

Latent states follow each other and emit the words of a text, then its end.  Each training
round works out, in every partition, how often its texts are expected to use each state and
transition; Spark adds the counts up, and their shares are the next model.  The scaled
forward recursion gives the exact probability of a whole text.

The vocabulary grows with the corpus, but what a task must hold does not: at most ``m`` words
can have an ``m``-th of all tokens each.  States emit such frequent words themselves.  Other
words come from a class, that of their ending, and then by their share of the class; the
counts that this needs are joined in by Spark.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.session import shared_dir

STATES = 8
ROUNDS = 11  # each over all training texts
OWN_WORDS = 1 << 16  # words with at least this part of all tokens are emitted by states
LISTED_WORDS = 1 << 20  # words with at least this part are known to every task
CLASSES = 256
PRIOR = 100
BATCH_TOKENS = 1 << 19  # texts worked on together
END = b""  # the end of a text counts as a word that no text holds


def split_words(text: str | None) -> list[bytes]:
    """The words of a text, only A-Z lower-cased, and its end."""
    return [*(text or "").encode().lower().split(), END]


def longest_first(rows: pd.DataFrame) -> pd.DataFrame:
    """``rows`` by falling length of their ``text``.

    The recursion takes as many steps as the longest text worked on has words, so texts of like
    lengths belong together.
    """
    lengths = np.array([len(text or "") for text in rows["text"]], np.int64)
    return rows.iloc[np.argsort(-lengths, kind="stable")]


class Numbers(dict):
    """Numbers of the listed words; for others, minus one and the class of their ending."""

    def __missing__(self, word: bytes) -> int:
        return -1 - zlib.crc32(word[-3:]) % CLASSES


@dataclass
class Model:
    """The trained model; ``words`` holds the count of every word of the training texts."""

    words: DataFrame | None
    tokens: int  # of the training texts, ends included
    distinct: int
    numbers: Numbers
    counts: np.ndarray  # of the listed words
    symbols: np.ndarray  # what states emit for the listed words; the classes come first
    class_sizes: np.ndarray  # smoothed number of tokens of each class
    shares: np.ndarray  # of each symbol, over all texts
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # one row a symbol

    def symbols_of(self, numbers: np.ndarray) -> np.ndarray:
        """What states emit for words with these ``numbers``."""
        return np.where(numbers < 0, -1 - numbers, np.append(self.symbols, 0)[np.maximum(numbers, -1)])


def _batches(texts, model: Model) -> Iterator[tuple[list[list[bytes]], np.ndarray, np.ndarray]]:
    """The words, their numbers and the text lengths of about ``BATCH_TOKENS`` at a time."""
    held, size = [], 0
    for text in texts:
        held.append(split_words(text))
        size += len(held[-1])
        if size >= BATCH_TOKENS:
            yield _numbered(held, model)
            held, size = [], 0
    if held:
        yield _numbered(held, model)


def _numbered(texts: list[list[bytes]], model: Model):
    numbers = [np.fromiter(map(model.numbers.__getitem__, words), np.int64, len(words))
               for words in texts]
    return texts, np.concatenate(numbers), np.array(list(map(len, texts)))


class Recursion:
    """Forward and backward recursion over many texts at once.

    Tokens are laid out by their place in the text and then by text, the longest first, so that
    each step works on one stretch of memory for each state.
    """

    def __init__(self, model: Model, symbols: np.ndarray, lengths: np.ndarray):
        self.model = model
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        place = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.active = np.bincount(place)  # how many texts reach each place
        self.ends = np.cumsum(self.active)
        self.at = (self.ends - self.active)[place] + np.repeat(rank, lengths)
        self.symbols = np.empty(len(symbols), np.int64)
        self.symbols[self.at] = symbols
        self.emits = np.take(np.ascontiguousarray(model.emits.T), self.symbols, axis=1)

    def forward(self) -> np.ndarray:
        """The probability of each token given those before it, in the order of the texts."""
        moves, emits = np.ascontiguousarray(self.model.moves.T), self.emits
        self.states, self.scales = np.empty_like(emits), np.empty(emits.shape[1])
        state = np.repeat(self.model.start[:, None], self.active[0], axis=1)
        start = 0
        for end in self.ends.tolist():
            now, scale = self.states[:, start:end], self.scales[start:end]
            np.multiply(state[:, :end - start], emits[:, start:end], now)
            np.add.reduce(now, 0, None, scale)
            np.divide(now, scale, now)
            state, start = moves @ now, end
        return self.scales[self.at]

    def expected(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often the texts are expected to start in, move between and emit from states."""
        self.forward()
        model, first = self.model, int(self.active[0])
        ahead = self.emits  # becomes the weight of each token and all that follows it
        ahead /= self.scales
        behind, end = np.ones((len(model.start), 0)), ahead.shape[1]
        for start in (self.ends - self.active)[::-1].tolist():
            reached = ahead[:, start:start + behind.shape[1]]
            np.multiply(reached, behind, reached)
            behind, end = model.moves @ ahead[:, start:end], start
        # Each weight, times that of what came before, is now the share of a state in a token.
        moves = np.zeros_like(model.moves)
        before = np.arange(first, ahead.shape[1]) - np.repeat(self.active[:-1], self.active[1:])
        for i in range(0, len(before), 1 << 14):
            past = np.take(self.states, before[i:i + (1 << 14)], axis=1)
            now = ahead[:, first + i:first + i + past.shape[1]]
            moves += past @ now.T
            now *= model.moves.T @ past
        ahead[:, :first] *= model.start[:, None]
        used = [np.bincount(self.symbols, state, len(model.emits)) for state in ahead]
        return ahead[:, :first].sum(axis=1), moves * model.moves, np.stack(used, axis=1)


def encoded(texts, model: Model) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The symbols that states emit for some texts and the text lengths, batch by batch."""
    for _, numbers, lengths in _batches(texts, model):
        yield model.symbols_of(numbers), lengths


def expected_counts(texts, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Baum-Welch counts of some texts, added up."""
    return added_counts(encoded(texts, model), model)


def added_counts(batches, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Baum-Welch counts of batches of ``encoded`` texts, added up."""
    total = [np.zeros_like(model.start), np.zeros_like(model.moves), np.zeros_like(model.emits)]
    for symbols, lengths in batches:
        for whole, part in zip(total, Recursion(model, symbols, lengths).expected()):
            whole += part
    return tuple(total)


def _improve(model: Model, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> None:
    """Take the shares of the expected counts as the new model.

    ``PRIOR`` tokens a state, spread like the symbols of all texts, keep every text possible.
    """
    model.start = (start + 1) / (start + 1).sum()
    model.moves = (moves + 1) / (moves + 1).sum(axis=1, keepdims=True)
    emits = emits + PRIOR * model.shares[:, None]
    model.emits = emits / emits.sum(axis=0)


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all whole texts of the column ``text``; ends count as the word ``''``."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(split_words(text))
                if len(found) >= BATCH_TOKENS:
                    yield rows(found)
                    found = Counter()
        if found:
            yield rows(found)

    def rows(found: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": np.array(list(map(bytes.decode, found)), object),
                             "n": list(found.values())})

    return (texts.mapInPandas(counted, "word string, n long").groupBy("word")
            .agg(F.sum("n").alias("n")))


def _untrained(words: DataFrame, states: int) -> Model:
    """A model that knows all counts, with states that differ only by chance."""
    total = words.agg(F.sum("n"), F.count("n")).first()
    tokens, distinct = total[0] or 0, total[1]
    listed = words.where(F.col("n") * LISTED_WORDS >= tokens).toPandas().sort_values("word")
    counts = listed["n"].to_numpy(np.int64)
    own = counts * OWN_WORDS >= tokens
    numbers = Numbers((word.encode(), i) for i, word in enumerate(listed["word"]))
    classes = np.array([-1 - numbers.__missing__(word) for word in numbers], dtype=np.int64)
    symbols = np.where(own, CLASSES + np.cumsum(own) - 1, classes)

    ending = F.pmod(F.crc32(F.expr("substring(cast(word as binary), -3, 3)")), F.lit(CLASSES))
    sizes, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in (words.where(F.col("n") * OWN_WORDS < tokens).groupBy(ending.alias("ending"))
                .agg(F.sum("n").alias("n"), F.count("n").alias("words")).collect()):
        sizes[row["ending"]], kinds[row["ending"]] = row["n"], row["words"]
    sizes += 0.5 * (kinds + 1)  # half a token more a word, and as much for all unseen ones
    shares = np.concatenate([sizes, counts[own] + 0.5])
    shares /= shares.sum()

    chance = np.random.default_rng(17)
    emits = shares[:, None] * chance.uniform(0.2, 1.8, (len(shares), states))
    moves = np.full((states, states), 0.3 / states) + 0.7 * np.eye(states)
    return Model(words, tokens, distinct, numbers, counts, symbols, sizes, shares,
                 np.full(states, 1 / states), moves, emits / emits.sum(axis=0))


def train(docs: DataFrame, text_col: str = "text", states: int = STATES,
          rounds: int = ROUNDS) -> Model:
    """Learn a model from all texts of ``docs``; null texts are empty.

    Word counts and every round cover all texts.  The texts are turned into symbols once, and
    these are kept on disk for the rounds.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text"))
    model = _untrained(count_words(texts).checkpoint(), states)
    listed = replace(model, words=None)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = (text for batch in batches for text in longest_first(batch)["text"])
        for symbols, lengths in encoded(texts, listed):
            yield pd.DataFrame({"symbols": [symbols.astype("<i4").tobytes()],
                                "lengths": [lengths.astype("<i4").tobytes()]})

    names = [f"s{i}" for i in range(states)]
    batched = texts.mapInPandas(encode, "symbols binary, lengths binary").persist(StorageLevel.DISK_ONLY)
    for _ in range(rounds if model.tokens else 0):
        # The rounds need no words, only what states do.
        current = replace(model, words=None, numbers=Numbers())

        def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            start, moves, emits = added_counts(
                ((np.frombuffer(symbols, "<i4"), np.frombuffer(lengths, "<i4").astype(np.int64))
                 for batch in batches for symbols, lengths in zip(batch["symbols"], batch["lengths"])),
                current)
            # The rows of all three tables follow each other.
            counts = pd.DataFrame(np.concatenate([start[None], moves, emits]), columns=names)
            counts.insert(0, "row", np.arange(len(counts)))
            yield counts[counts[names].any(axis=1)]

        found = batched.mapInPandas(expected, "row long, " + ", ".join(f"{s} double" for s in names))
        total = np.zeros((1 + states + len(model.shares), states))
        for row in found.groupBy("row").agg(*[F.sum(s).alias(s) for s in names]).collect():
            total[row[0]] = row[1:]
        _improve(model, total[0], total[1:1 + states], total[1 + states:])
    batched.unpersist()
    return model


def score(docs: DataFrame, model: Model, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``<id_col>, n_tokens, n_known, base_score, score`` of every row of ``docs``.

    ``score`` is the log10 probability of the whole text under the model.  ``base_score`` is
    that by the smoothed share of each token alone, and ``n_known`` counts the tokens that the
    training texts hold.  Null texts are empty and consist of their end.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    listed = replace(model, words=None)
    log_sizes = np.log10(model.class_sizes)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        log_counts = np.log10(np.append(listed.counts, 0) + 0.5)
        for batch in map(longest_first, batches):
            first = 0
            for texts, numbers, lengths in _batches(batch["text"], listed):
                rows = batch.iloc[first:first + len(texts)][["id", "key"]].reset_index(drop=True)
                first += len(texts)
                starts = np.cumsum(lengths) - lengths
                known, symbols = numbers >= 0, listed.symbols_of(numbers)
                logs = np.where(known, log_counts[np.maximum(numbers, -1)], 0)
                states = np.log10(Recursion(listed, symbols, lengths).forward())
                in_class = symbols < CLASSES
                states[in_class] += logs[in_class] - log_sizes[symbols[in_class]]
                # No word holds a blank, so these rows match none; they spread over all tasks.
                yield rows.assign(
                    word=np.array([f" {key % 4096}" for key in rows["key"]], object),
                    times=0, n_tokens=lengths,
                    n_known=np.add.reduceat(known.astype(np.int64), starts),
                    base=np.add.reduceat(logs, starts), states=np.add.reduceat(states, starts))
                text = np.repeat(np.arange(len(texts)), lengths)[~known]
                place = np.flatnonzero(~known) - starts[text]
                rest = Counter((i, texts[i][at]) for i, at in zip(text.tolist(), place.tolist()))
                if rest:
                    yield rows.iloc[[i for i, _ in rest]].assign(
                        word=np.array([word.decode() for _, word in rest], object),
                        times=np.array(list(rest.values()), np.int64),
                        n_tokens=0, n_known=0, base=0.0, states=0.0)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.monotonically_increasing_id().alias("key"))
    parts = rows.mapInPandas(scored, f"id {kind}, key long, word string, times long, "
                                     "n_tokens long, n_known long, base double, states double")
    logs = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    whole = parts.join(model.words, "word", "left").groupBy("id", "key").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))
        .alias("n_known"),
        F.sum(F.col("base") + logs).alias("base"), F.sum(F.col("states") + logs).alias("score"))
    each = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return whole.select(F.col("id").alias(id_col), "n_tokens", "n_known",
                        (F.col("base") - F.col("n_tokens") * each).alias("base_score"), "score")
