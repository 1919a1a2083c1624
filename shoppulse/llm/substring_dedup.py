"""Removal of passages that an earlier document already has, by relative Lempel-Ziv parsing.

Each document is parsed into factors: passages that earlier documents, those with a
smaller id, repeat in every window of ``window`` words.  Each window is looked up on its
own and refers to the least id that holds it; neighbouring windows with the same
reference form a factor.  So no repeated window is lost where the reference changes, but
a factor is not always the longest passage that one document holds, and its windows may
stand apart in the reference.

The references are indexed in two steps that keep the shuffles small.  Every window
of words has an anchor, the word group of least hash in it, which equal windows
share; the windows around one anchor form a stretch.  Where all documents with an
anchor agree on the whole stretch, it is known to repeat at once.  Only windows
around the other shared anchors, at the edges of passages, are indexed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.text import mix, window_hashes, word_hashes

ANCHOR_WORDS = 5
TEXTS_AT_ONCE = 1024  # bounds what a worker holds beside its input
FACTOR = "array<struct<start:int,words:int,ref_id:{kind}>>"


def stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The windows of a text grouped by anchor, in order.

    Returns the anchor hashes, the hashes of the whole stretches, the first window of
    each stretch, the number of its windows, and the hashes of all windows.
    """
    size = min(ANCHOR_WORDS, window)
    groups, windows = window_hashes(words, size), window_hashes(words, window)
    if not len(windows):
        return windows, windows, np.zeros(0, np.int64), np.zeros(0, np.int64), windows
    least, width, span = groups, 1, window - size + 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    runs = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    place = np.arange(len(least)) - np.repeat(runs, np.diff(np.append(runs, len(least))))
    first = np.flatnonzero(place % span == 0)  # cuts runs of an anchor that repeats
    count = np.diff(np.append(first, len(least)))
    # First and last window overlap or touch, so together they fix the whole stretch.
    whole = mix(windows[first] + mix(windows[first + count - 1] + count.astype(np.uint64)))
    return least[first], whole, first, count, windows


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _packed(keys: list[np.ndarray], names: list[str], place: pa.Table) -> list[pa.RecordBatch]:
    """One row for each different key: its first place, and any further ones in ``more``.

    So a passage that very many documents share costs one row a batch when keys are shuffled.
    Rows keep the order of the texts, which lets the shuffle compress them better.
    """
    order = np.lexsort(keys)
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.logical_or.reduce([key[order[1:]] != key[order[:-1]] for key in keys])
    runs = np.flatnonzero(new)
    further = np.diff(np.append(runs, len(order))) - 1
    rest = place.take(order[~new]).combine_chunks()
    values = pa.StructArray.from_arrays(
        [pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
         for column in rest.columns], names=rest.column_names)
    offsets = pa.array(np.append(0, np.cumsum(further)).astype(np.int32),
                       mask=np.append(further == 0, False))
    found = place.take(order[runs])
    for name, key in zip(names, keys):
        found = found.append_column(name, pa.array(key[order[runs]].view(np.int64)))
    found = found.append_column("more", pa.ListArray.from_arrays(offsets, values))
    return found.take(np.argsort(order[runs])).select(
        ["more", *names, *place.column_names]).combine_chunks().to_batches()


def _anchor_rows(docs: DataFrame, window: int, kind: str) -> DataFrame:
    """The anchors of all documents ``id, text`` with the hashes of their whole stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            found = [stretches(word_hashes(text), window)[:2]
                     for text in batch.column("text").to_pylist()]
            owner = np.repeat(np.arange(len(found)), [len(anchor) for anchor, _ in found])
            if len(owner):
                keys = [np.concatenate(part) for part in zip(*found)]
                yield from _packed(keys, ["anchor", "whole"],
                                   pa.table({"id": batch.column("id").take(pa.array(owner))}))

    return docs.mapInArrow(run, f"more array<struct<id:{kind}>>, anchor long, whole long, id {kind}")


def _window_rows(docs: DataFrame, text_col: str, window: int, kind: str) -> DataFrame:
    """Stretches that repeat with their reference, and single windows still to be looked up.

    Stretches have their reference in ``known`` and are dealt out by document.
    """
    def rows(key, text: str, anchors: np.ndarray, least: np.ndarray, agreed: np.ndarray):
        anchor, _, first, count, windows = stretches(word_hashes(text), window)
        order = np.argsort(anchors)
        place = np.minimum(np.searchsorted(anchors[order], anchor.view(np.int64)), len(order) - 1)
        place = order[place]
        shared = anchors[place] == anchor.view(np.int64)
        known = np.flatnonzero(shared & agreed[place] & (least[place] < key))
        single = np.repeat(shared & ~agreed[place], count).nonzero()[0]
        own = pd.util.hash_array(np.array([key], dtype=least.dtype), categorize=False)
        return (np.concatenate([first[known], single]),
                np.concatenate([count[known], np.ones(len(single), np.int64)]),
                [*least[place[known]].tolist(), *[None] * len(single)],
                np.concatenate([np.repeat(own, len(known)), windows[single]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            batch = batch.filter(pc.and_(batch.column("anchors").is_valid(), pc.is_valid(
                pc.struct_field(batch.column("row"), text_col))))
            texts = pc.struct_field(batch.column("row"), text_col).to_pylist()
            columns = batch.select(["id", "anchors", "least", "agreed"]).to_pandas()
            found = [rows(key, text, *row) for key, text, *row in zip(
                columns["id"], texts, columns["anchors"], columns["least"], columns["agreed"])]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(row[0]) for row in found]))
            if len(owner):
                start, count, known, windows = zip(*found)
                ids = batch.column("id").take(owner)
                yield from _packed([np.concatenate(windows)], ["window"], pa.table({
                    "count": pa.array(np.concatenate(count).astype(np.int32)),
                    "known": pa.array(chain.from_iterable(known), type=ids.type),
                    "copy": batch.column("copy").take(owner),
                    "start": pa.array(np.concatenate(start).astype(np.int32)), "id": ids}))

    place = "count int, known {0}, copy int, start int, id {0}".format(kind)
    return docs.mapInArrow(run, f"more array<struct<{place}>>, window long, {place}")


def _factors(hits: Column, window: int, kind: str) -> Column:
    """Join stretches and windows that follow each other in the same reference to factors."""
    @F.pandas_udf(FACTOR.format(kind=kind))
    def parsed(rows: pd.Series) -> pd.Series:
        out = []
        for row in rows:
            factors: list[dict] = []
            for hit in sorted(row if row is not None else (), key=lambda hit: hit["start"]):
                last = factors[-1] if factors else None
                if (last and last["ref_id"] == hit["ref_id"]
                        and hit["start"] == last["start"] + last["words"] - window + 1):
                    last["words"] += hit["count"]
                else:
                    factors.append({"start": hit["start"], "words": hit["count"] + window - 1,
                                    "ref_id": hit["ref_id"]})
            out.append(factors)
        return pd.Series(out, dtype=object)
    return parsed(hits)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, copy, row``: whole rows with their key; the hash tells rows of equal id apart."""
    return docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("copy"),
                       F.struct("*").alias("row"))


def _places(*names: str) -> Column:
    """The first and all further places of packed rows in one array."""
    first = F.array(F.struct(*names))
    return F.when(F.col("more").isNull(), first).otherwise(F.concat(first, "more"))


def _repeats(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``id, hits``: the repeated stretches and windows of all texts of an id.

    Anchors and windows are each shuffled once, and the least id of each is found in place.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    placed = keyed(docs, id_col, text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = _anchor_rows(texts.where("id is not null and text is not null"), window, kind)
    alike = Window.partitionBy("anchor")
    shared = (found.select(
        "anchor", "id", "more",
        F.min(F.least("id", F.array_min("more.id"))).over(alike).alias("least"),
        F.max(F.greatest("id", F.array_max("more.id"))).over(alike).alias("most"),
        (F.min("whole").over(alike) == F.max("whole").over(alike)).alias("agreed"))
        .where("least < most")
        .select("anchor", "least", "agreed", F.explode(_places("id")).alias("place"))
        .groupBy("place.id")
        .agg(F.collect_list(F.struct("anchor", "least", "agreed")).alias("s"))
        .select("id", F.col("s.anchor").alias("anchors"), F.col("s.least").alias("least"),
                F.col("s.agreed").alias("agreed")))
    # All columns are passed on, so that this shuffle of the texts can serve the caller again.
    windows = _window_rows(placed.join(shared, "id", "left"), text_col, window, kind)
    least = F.min(F.least("id", F.array_min("more.id"))).over(Window.partitionBy("window"))
    return (windows.withColumn("least", least)
            .where("more is not null or known is not null or least < id")
            .select("least", F.explode(_places("count", "known", "copy", "start", "id"))
                    .alias("place"))
            .select("place.*", F.coalesce("place.known", "least").alias("ref_id"))
            .where("ref_id < id").groupBy("id")
            .agg(F.collect_set(F.struct("copy", "start", "count", "ref_id")).alias("hits")))


def factorize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              window: int = 13) -> DataFrame:
    """``docs`` with the ``factors`` of each text that repeats passages of earlier ones.

    A factor has its first word, its number of words, and the least id of a document that
    holds its windows.  Neighbouring factors may overlap.  Other texts have null.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    plain = docs.drop("factors")
    own = F.filter("hits", lambda hit: hit["copy"] == F.col("copy"))
    return (keyed(plain, id_col, text_col)
            .join(_repeats(plain, id_col, text_col, window), "id", "left")
            .select("row", F.when(F.size(own) > 0, _factors(own, window, kind)).alias("factors"))
            .select("row.*", "factors"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 13) -> DataFrame:
    """``docs`` without the words that stand in a passage of a smaller id.

    Adds ``n_words, n_removed`` and the ``factors`` of ``factorize`` (null if nothing
    repeats).  A text that loses words keeps the rest joined by single blanks,
    or is empty; the others stay as they are, null included.  Rows without an id are
    neither changed nor references; rows of equal id do not count as earlier than each
    other.
    """
    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, factors in zip(texts, spans):
            words = split_words(text)
            gone = np.zeros(len(words), dtype=bool)
            for factor in factors if factors is not None else ():
                gone[factor["start"]:factor["start"] + factor["words"]] = True
            if gone.any():
                text = b" ".join([words[i] for i in np.flatnonzero(~gone)]).decode()
            out.append((text, len(words), int(gone.sum())))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    found = factorize(docs.drop("n_words", "n_removed"), id_col, text_col, window)
    whole = found.select(F.struct("*").alias("row"),
                         cut(F.col(text_col), F.col("factors")).alias("cut"))
    return whole.select(*[F.col("cut.text").alias(name) if name == text_col
                          else F.col("row")[name].alias(name) for name in found.columns],
                        "cut.n_words", "cut.n_removed")


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; none if it is null.

    ``bytes.split`` separates at exactly the six characters that end a word here.
    """
    return (text or "").encode().split()


def joined_words(text: Column) -> Column:
    """The words of each text joined by single blanks."""
    @F.pandas_udf("string")
    def joined(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: b" ".join(split_words(text)).decode())
    return joined(text)
