"""Fingerprints of texts from their Lempel-Ziv phrases.

A text is parsed from left to right into phrases, each the shortest string that is
not in the dictionary yet, which it then joins.  Texts that would compress well
together share phrases.  The fingerprint keeps the least hash of the phrase set
under each of many hash functions; the share of equal places of two fingerprints
estimates the Jaccard similarity of the phrase sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.text import mix

PLACES = 128
_HEX = 4  # hex digits of each place
_RANDOM = np.random.default_rng(77)
_FACTORS = _RANDOM.integers(1, 2**31, PLACES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, PLACES, dtype=np.uint32)


def parse(text: str, phrases: set[str], open_phrase: str = "") -> str:
    """Add the phrases of ``text`` to ``phrases``; returns the unfinished last phrase.

    Passing that phrase on with the text that follows continues the same parse.
    """
    phrase, add = open_phrase, phrases.add
    for letter in text:
        phrase += letter
        if phrase not in phrases:
            add(phrase)
            phrase = ""
    return phrase


def fingerprint(phrases: set[str]) -> str:
    """The hex fingerprint of a phrase set; the empty set has all digits ``f``."""
    if not phrases:
        return "f" * (PLACES * _HEX)
    ordered = list(phrases)
    letters = np.frombuffer("".join(ordered).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    lengths = np.fromiter(map(len, ordered), dtype=np.int64, count=len(ordered))
    starts = np.cumsum(lengths) - lengths
    place = (np.arange(len(letters)) - np.repeat(starts, lengths)).astype(np.uint64)
    hashes = mix(np.add.reduceat(mix(letters + (place << np.uint64(32))), starts))
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(PLACES, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(low), 4096):  # bounds the table for very long texts
        table = low[i:i + 4096, None] * _FACTORS + _SHIFTS
        np.minimum(least, table.min(axis=0), out=least)
    return (mix(least.astype(np.uint64)) & np.uint64(0xFFFF)).astype(">u2").tobytes().hex()


def text_fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; null counts as empty."""
    phrases: set[str] = set()
    parse(text or "", phrases)
    return fingerprint(phrases)


def fingerprints(text: Column) -> Column:
    """The fingerprint of each text."""
    @F.pandas_udf("string")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text) for text in texts], dtype=object)
    return computed(text)


def likeness(first: str, second: str) -> float:
    """The share of equal places of two fingerprints, from 0 to 1."""
    a, b = (np.frombuffer(bytes.fromhex(x), dtype=">u2") for x in (first, second))
    return float((a == b).mean())


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows in descending id order within tasks, each task ending on its successor's row.

    Returns ``bucket, tail, id, text``.  Buckets are id ranges cut at quantiles, as
    many as shuffle partitions; the first row of each is copied to the end of the
    bucket before it (``tail`` true), and the very first row follows the last.  Only
    one id per bucket passes through the Spark driver.  Null ids come last.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("key"),
                       F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("key", [i / buckets for i in range(1, buckets)], 0.2 / buckets)
    cuts = sorted({int(cut) for cut in cuts})
    bucket = F.lit(0)
    if cuts:
        bucket = F.size(F.filter(F.lit(cuts), lambda cut: cut >= F.col("key")))
    rows = rows.withColumn("bucket", bucket)
    heads = [(row.bucket, row.key) for row in
             rows.groupBy("bucket").agg(F.max("key").alias("key")).orderBy("bucket").collect()]
    follows = spark.createDataFrame(
        [(key, heads[i - 1][0]) for i, (_, key) in enumerate(heads)], "key long, before int")
    own = F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("tail"))
    copy = F.struct(F.col("before").alias("bucket"), F.lit(True).alias("tail"))
    return (rows.join(F.broadcast(follows), "key", "left")
            .select("key", "id", "text", F.explode(F.when(F.col("before").isNull(), F.array(own))
                                                   .otherwise(F.array(own, copy))).alias("at"))
            .select("at.*", "key", "id", "text").repartition(buckets, "bucket")
            .sortWithinPartitions("bucket", "tail", F.desc("key"), "text").drop("key"))


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compare each text with an edited copy and with the next text by descending id.

    The edited copy has the last third of the text's code points replaced by the
    first as many of the next text (the first text follows the last).  Returns
    ``<id_col>, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited,
    near_next``.  A null text counts as empty; a lone text follows itself; rows of
    equal id are ordered by text.  The common part of a text and its edited copy is
    parsed once.
    """
    def compared(row, following, known: str | None) -> tuple[tuple, str]:
        text, other = row.text or "", following.text or ""
        cut = len(text) // 3
        keep = len(text) - cut
        own: set[str] = set()
        rest = parse(text[:keep], own)
        edited = own.copy()
        parse(other[:cut], edited, rest)
        if known is None:
            parse(text[keep:], own, rest)
            known = fingerprint(own)
        after, changed = text_fingerprint(other), fingerprint(edited)
        return (row.id, len(text), text[:keep] + other[:cut], known, changed,
                likeness(known, changed), likeness(known, after)), after

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, known = None, None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if before is not None and before.bucket == row.bucket:
                    result, known = compared(before, row, known)
                    out.append(result)
                else:
                    known = None
                before = None if row.tail else row
            yield pd.DataFrame(out, columns=names)

    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]
    return (with_next(docs, id_col, text_col)
            .mapInPandas(run, f"id {kind}, n_chars long, edited_text string, fingerprint string, "
                              "edited_fingerprint string, near_edited double, near_next double")
            .withColumnRenamed("id", id_col))
