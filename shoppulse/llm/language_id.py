"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to four bytes with counts of the
bytes that followed them.  A byte is coded by the longest context that has seen it;
every longer context that has not costs an escape.  The statistics are frozen after
training, so the cost of every stored context and byte is worked out once.  The
language whose tree codes a whole text in the fewest bits is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
CHUNK = 1 << 20
UNDETERMINED = "und"


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes at every position of ``data`` from ``ORDER`` on, as numbers."""
    out = np.zeros(len(data) - ORDER, dtype=np.int64)
    for back in range(size - 1, -1, -1):
        out = (out << 8) | data[ORDER - back:len(data) - back]
    return out


def padded(text: str) -> np.ndarray:
    """Lower-cased UTF-8 bytes after ``ORDER`` line feeds, the context of the first byte."""
    return np.frombuffer(b"\n" * ORDER + text.lower().encode("utf-8", "surrogatepass"),
                         dtype=np.uint8)


@dataclass
class Level:
    """Costs in bits of one context length, a row per entry and a column per language."""

    grams: np.ndarray  # context and byte, sorted
    bits: np.ndarray
    contexts: np.ndarray  # sorted
    escapes: np.ndarray


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)


class ContextTrees:
    """The frozen trees of all languages."""

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        """``counts[k]``: grams of ``k + 1`` bytes, sorted, and their counts by language."""
        self.languages = languages
        self.levels: list[Level] = []
        for keys, seen in counts:
            contexts, first = np.unique(keys >> 8, return_index=True)
            total = np.add.reduceat(seen, first, axis=0).astype(float)
            kinds = np.add.reduceat(seen > 0, first, axis=0, dtype=float)
            both = np.maximum(total + kinds, 1)
            escapes = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / both), 0)
            at = np.searchsorted(contexts, keys >> 8)
            shorter = self._bits(keys, len(self.levels))
            bits = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / both[at]),
                            escapes[at] + shorter)
            self.levels.append(Level(keys, bits.astype(np.float32), contexts,
                                     escapes.astype(np.float32)))

    def _bits(self, wanted: np.ndarray, size: int) -> np.ndarray:
        """Bits of each gram by language, coded with contexts under ``size`` bytes."""
        if size == 0:
            return np.full((len(wanted), len(self.languages)), 8, dtype=np.float32)
        level = self.levels[size - 1]
        wanted = wanted & ((1 << 8 * size) - 1)
        at, known = _found(level.grams, wanted)
        out = np.zeros((len(wanted), len(self.languages)), dtype=np.float32)
        out[known] = level.bits[at[known]]
        rest = np.flatnonzero(~known)
        if len(rest):
            at, known = _found(level.contexts, wanted[rest] >> 8)
            out[rest] = self._bits(wanted[rest], size - 1)
            out[rest[known]] += level.escapes[at[known]]
        return out

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits of the whole text by language."""
        data, total = padded(text), np.zeros(len(self.languages))
        for start in range(0, len(data) - ORDER, CHUNK):
            part = data[start:start + CHUNK + ORDER]
            total += self._bits(grams(part, ORDER + 1), ORDER + 1).sum(axis=0, dtype=float)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability if all were as likely before; see ``identify``."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits.min() - bits, -60)).sum())


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          sample_docs: int = 600, least_count: int = 2) -> ContextTrees:
    """Build the trees from about ``sample_docs`` different texts of each language.

    The sample is chosen by a hash of the text.  Grams of three bytes and more that
    occur under ``least_count`` times in it are left out.  The model size is bounded
    by the sample, which does not grow with ``docs``.  Rows without text or language
    are not used.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    different = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    sizes = {row.lang: row.texts for row in different.collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], [])
    steps = 1 << 30
    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, min(steps, steps * sample_docs // sizes[lang]))])
    sample = (rows.where(F.pmod(F.xxhash64("text"), F.lit(steps)) < share[F.col("lang")])
              .distinct())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                data = [padded(text) for text in texts]
                for size in range(1, ORDER + 2):
                    keys, seen = np.unique(np.concatenate([grams(x, size) for x in data]),
                                           return_counts=True)
                    yield pd.DataFrame({"lang": lang, "size": size, "gram": keys, "seen": seen})

    found = (sample.mapInPandas(count, "lang string, size int, gram long, seen long")
             .groupBy("size", "gram", "lang").agg(F.sum("seen").alias("seen"))
             .where((F.col("size") < 3) | (F.col("seen") >= least_count)).toPandas())
    counts = []
    for size in range(1, ORDER + 2):
        part = found[found["size"] == size]
        keys, at = np.unique(part["gram"].to_numpy(np.int64), return_inverse=True)
        seen = np.zeros((len(keys), len(languages)), dtype=np.int64)
        seen[at, np.searchsorted(languages, part["lang"].to_numpy(str))] = part["seen"]
        if not len(keys):
            break
        counts.append((keys, seen))
    counts += [(np.zeros(1, dtype=np.int64), np.zeros((1, len(languages)), dtype=np.int64))
               for _ in range(ORDER + 1 - len(counts))]
    return ContextTrees(languages, counts)


def identify(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1) from each whole text.

    Texts that are null or have no letter get ``und`` and score 0, as does everything
    if nothing was learned.  Equal code lengths go to the first language by name.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.value.predict(text) for text in texts],
                            columns=["lang", "score"])

    return (docs.withColumn("lang_pred", predicted(F.col(text_col)))
            .withColumn("lang_score", F.col("lang_pred.score"))
            .withColumn("lang_pred", F.col("lang_pred.lang")))


def held_out(id_col: Column, folds: int = 5) -> Column:
    """Whether a row belongs to the fold that training leaves out."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds == 0
