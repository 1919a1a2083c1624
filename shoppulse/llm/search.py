"""Ranked lexical search over an inverted index, by Block-Max MaxScore.

``build_index`` cuts the documents into segments and stores one posting list a term and
segment, in blocks of ``BLOCK`` postings.  A block keeps its greatest term frequency and its
shortest document, which bound the score of everything in it whatever the collection's
statistics are.  ``search`` adds up those statistics, then searches each segment on its own
and merges the best documents of all segments.

Inside a segment the lists of a query are split by their bounds.  Documents that occur only
in the non-essential lists cannot reach the best found so far, so candidates come from the
essential lists alone.  The other lists are then visited by falling bound: the maximum of
the one block that may hold a candidate decides whether it can still succeed, and only
blocks with such candidates are decompressed.

The score of a document is the sum, over the terms of the query, of
``w * ((10**9 * tf) div (1000 * tf + 12 * m))`` with ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``
and ``m = 75 + (25 * n * N) div L``; ``n`` is the document's number of terms, ``N`` the number
of documents with terms and ``L`` the number of all their terms.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import run_dir

BLOCK = 128
SEGMENT_TERMS = 1 << 21  # a segment ends with the document that brings it to so many terms
SEGMENT_DOCUMENTS = 1 << 16  # places in a segment are stored in 16 bits
PASSED_ROWS = 1 << 14  # index rows passed on to Spark at once
QUERY_BLOCK = 1024  # queries searched together in one task
FIRST_WINDOW = 1024  # places searched before the first threshold is known

_LETTERS = bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B))
_TERM_BYTES = bytes(byte if byte >= 0x80 or byte in _LETTERS else 0x20
                    for byte in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and all other characters above
    U+007F, with only A-Z lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class SegmentWriter:
    """Collects documents in memory until they are written as one segment."""

    def __init__(self):
        self.ids: list = []
        self.lengths: list[int] = []
        self.numbers: defaultdict = defaultdict()
        self.numbers.default_factory = self.numbers.__len__  # terms are numbered as they come
        self.terms: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, key, text: str | None) -> None:
        terms = terms_of(text)
        found = Counter(terms)
        self.ids.append(key)
        self.lengths.append(len(terms))
        self.terms.append(np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found)))
        self.counts.append(np.fromiter(found.values(), np.int64, len(found)))

    def rows(self, segment: int, id_type: pa.DataType) -> pa.RecordBatch:
        """The posting lists of the segment and, under the empty term, its documents."""
        by_id = np.argsort(np.array(self.ids), kind="stable")  # ties go to the smaller id
        lengths = np.array(self.lengths, dtype=np.int64)[by_id]
        term = np.concatenate([self.terms[i] for i in by_id])
        count = np.concatenate([self.counts[i] for i in by_id])
        place = np.repeat(np.arange(len(by_id)), [len(self.terms[i]) for i in by_id])
        order = np.argsort(term, kind="stable")
        term, count, place = term[order], count[order], place[order]

        size = np.bincount(term, minlength=len(self.numbers))
        start = np.concatenate(([0], np.cumsum(size)))
        begins = (np.arange(len(term)) - start[term]) % BLOCK == 0
        gap = np.diff(place, prepend=0)
        gap[begins] = 0
        blocks = np.flatnonzero(begins)
        block_start = np.concatenate(([0], np.cumsum(-(-size // BLOCK))))
        most = np.maximum.reduceat(count, blocks) if len(blocks) else count
        shortest = np.minimum.reduceat(lengths[place], blocks) if len(blocks) else count
        width = np.min_scalar_type(int(count.max(initial=1)))

        def packed(values: np.ndarray, offsets: np.ndarray, kind, documents: bytes) -> pa.Array:
            data = values.astype(kind)
            ends = np.append(offsets * data.itemsize, data.nbytes + len(documents))
            return pa.Array.from_buffers(pa.binary(), len(offsets), [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data.tobytes() + documents)])

        nothing = pa.nulls(len(size), pa.list_(id_type))
        ids = pa.array([[self.ids[i] for i in by_id]], pa.list_(id_type))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(size) + 1, segment)),
            pa.array([*map(bytes.decode, self.numbers), ""]),
            pa.array(np.append(size, np.count_nonzero(lengths))),
            pa.array(np.append(np.add.reduceat(count, start[:-1]) if len(size) else size,
                               lengths.sum())),
            packed(place[blocks], block_start, np.uint16, b""),
            packed(most, block_start, np.uint32, b""),
            packed(shortest, block_start, np.uint32, lengths.astype(np.uint32).tobytes()),
            packed(gap, start, np.uint16, b""),
            packed(count, start, width, b""),
            pa.array(np.full(len(size) + 1, width.itemsize, dtype=np.int32)),
            pa.concat_arrays([nothing, ids]),
        ], names=["segment", "term", "docs", "occurrences", "first", "most", "shortest", "gaps",
                  "counts", "width", "ids"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                path: str | None = None) -> DataFrame:
    """Write the index of ``docs`` to ``path``, by default in the shared folder, and read it.

    Rows without an id are left out.  Null texts and texts without terms are never found and
    count nowhere.  Rows of equal id are documents of their own.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        "id is not null")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        writer, held = SegmentWriter(), 0
        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                writer.add(key, text.as_py())
                held += writer.lengths[-1]
                if held >= SEGMENT_TERMS or len(writer.ids) == SEGMENT_DOCUMENTS:
                    yield from passed(writer.rows(number, batch.schema.field("id").type))
                    writer, held, number = SegmentWriter(), 0, number + 1
        if writer.ids:
            yield from passed(writer.rows(number, batch.schema.field("id").type))

    def passed(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (rows.slice(start, PASSED_ROWS) for start in range(0, len(rows), PASSED_ROWS))

    # Small input files are read together, as every segment is searched for every query.
    tasks = max(spark.sparkContext.defaultParallelism, rows.count() // SEGMENT_DOCUMENTS)
    path = path or run_dir(spark, "search-index")
    rows.coalesce(tasks).mapInArrow(
        segments, "segment long, term string, docs long, occurrences long, first binary, "
                  "most binary, shortest binary, gaps binary, counts binary, width int, "
                  f"ids array<{kind}>").write.parquet(path)
    return spark.read.parquet(path)


class Postings:
    """One term's posting list in a segment, decompressed block by block."""

    def __init__(self, row, weight: int, norms: np.ndarray, norm_of):
        self.weight, self.norms, self.size = weight, norms, row.docs
        self.first = np.frombuffer(row.first, np.uint16).astype(np.int64)
        self.gaps = np.frombuffer(row.gaps, np.uint16)
        self.counts = np.frombuffer(row.counts, f"u{row.width}")
        self.maxima = self.scores(np.frombuffer(row.most, np.uint32).astype(np.int64),
                                  norm_of(np.frombuffer(row.shortest, np.uint32).astype(np.int64)))
        self.bound = int(self.maxima.max())

    def scores(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * counts // (1000 * counts + 12 * norms))

    def read(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the postings in the blocks ``low`` to ``high - 1``."""
        part = slice(low * BLOCK, high * BLOCK)
        steps = self.gaps[part].astype(np.int64)
        starts = np.arange(0, len(steps), BLOCK)
        steps[starts] = self.first[low:high]
        steps[starts[1:]] -= np.add.reduceat(steps, starts)[:-1]  # each block starts anew
        places = np.cumsum(steps)
        return places, self.scores(self.counts[part].astype(np.int64), self.norms[places])


def best_of_segment(lists: list[tuple[Postings, int]], places: int, k: int
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best documents, best first, ties to the lower place.

    ``lists`` holds each term's postings and how often the query repeats the term.
    """
    lists = sorted(lists, key=lambda one: one[0].bound * one[1])
    bounds = np.cumsum([0] + [postings.bound * times for postings, times in lists])
    best, best_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, width = 0, FIRST_WINDOW
    while start < places:
        end = min(places, start + width)
        threshold = int(best_scores[-1]) if len(best) == k else 0
        split = int(np.searchsorted(bounds, threshold, side="right")) - 1
        total = np.zeros(end - start, np.int64)
        for postings, times in lists[split:]:
            low = max(0, int(np.searchsorted(postings.first, start, side="right")) - 1)
            high = int(np.searchsorted(postings.first, end))
            if low < high:
                found, scores = postings.read(low, high)
                inside = slice(*np.searchsorted(found, [start, end]))
                total[found[inside] - start] += times * scores[inside]
        found = np.flatnonzero((total > 0) & (total + bounds[split] > threshold))
        scores, found = total[found], found + start
        for i in range(split - 1, -1, -1):
            if not len(found):
                break
            postings, times = lists[i]
            block = np.searchsorted(postings.first, found, side="right") - 1
            limit = np.where(block >= 0, times * postings.maxima[block], 0)
            able = scores + limit + bounds[i] > threshold
            found, scores, block = found[able], scores[able], block[able]
            for one in np.unique(block[block >= 0]):
                held, more = postings.read(one, one + 1)
                at = np.minimum(np.searchsorted(held, found), len(held) - 1)
                scores = scores + np.where(held[at] == found, times * more[at], 0)
        best = np.concatenate([best, found])
        best_scores = np.concatenate([best_scores, scores])
        order = np.lexsort((best, -best_scores))[:k]
        best, best_scores = best[order], best_scores[order]
        start, width = end, 4 * width
    return best, best_scores


def search(index: DataFrame, queries: DataFrame, query_id: str = "item_id",
           text_col: str = "text", doc_id: str = "doc_id", k: int = 20) -> DataFrame:
    """``<query_id>, rank, <doc_id>, score`` of the ``k`` best documents of each query.

    Only scores above 0 count; equal scores rank by smaller id.  A query without an id,
    or without terms that occur, has no rows.  Queries of equal id and text are one; those of
    equal id and other texts are ranked separately.
    """
    key_type = queries.schema[query_id].dataType.simpleString()
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    asked = (queries.select(F.col(query_id).alias("query"), F.col(text_col).alias("text"))
             .where("query is not null and text is not null").distinct()
             .withColumn("variant", F.xxhash64("text")))

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(query, variant, term.decode(), times)
                 for query, variant, text in zip(batch["query"], batch["variant"], batch["text"])
                 for term, times in Counter(terms_of(text)).items()],
                columns=["query", "variant", "term", "times"])

    total = index.where("term = ''").agg(F.sum("docs"), F.sum("occurrences")).first()
    n_docs, n_terms = total[0] or 0, total[1] or 1
    blocks = asked.count() // QUERY_BLOCK + 1
    uses = (asked.mapInPandas(terms, f"query {key_type}, variant long, term string, times long")
            .withColumn("block", F.pmod(F.xxhash64("query", "variant"), F.lit(blocks)))
            .groupBy("block", "term")
            .agg(F.collect_list(F.struct("query", "variant", "times")).alias("uses")))
    frequency = index.join(uses.select("term").distinct(), "term").groupBy("term").agg(
        F.sum("docs").alias("frequency"))
    documents = uses.select("block").distinct().select(
        "block", F.lit("").alias("term"), F.lit(None).cast(uses.schema["uses"].dataType)
        .alias("uses"), F.lit(0).cast("long").alias("frequency"))
    wanted = uses.join(frequency, "term").select(documents.columns).union(documents)

    def norm(lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths * n_docs // n_terms

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        documents = rows[rows["term"] == ""].iloc[0]
        norms = norm(np.frombuffer(documents["shortest"], np.uint32).astype(np.int64))
        asked = defaultdict(list)
        for row in rows[rows["term"] != ""].itertuples():
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row.frequency + 1)))
            if weight > 0:
                postings = Postings(row, weight, norms, norm)
                for use in row.uses:
                    asked[use["query"], use["variant"]].append((postings, use["times"]))
        parts = []
        for (query, variant), lists in asked.items():
            places, scores = best_of_segment(lists, len(norms), k)
            parts.append(pd.DataFrame({"query": query, "variant": variant,
                                       "doc": [documents["ids"][at] for at in places],
                                       "score": scores}))
        return pd.concat(parts) if parts else pd.DataFrame(
            columns=["query", "variant", "doc", "score"])

    best = index.join(wanted, "term").groupBy("segment", "block").applyInPandas(
        found, f"query {key_type}, variant long, doc {id_type}, score long")
    order = Window.partitionBy("query", "variant").orderBy(F.desc("score"), "doc")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias(query_id), "rank", F.col("doc").alias(doc_id), "score"))
