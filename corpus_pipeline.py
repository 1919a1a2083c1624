"""From raw documents to token counts: the corpus pipeline.

Each stage takes ``(spark, docs, base_dir)`` and works on all rows that the stage before
it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import bpe, language_id, mixing, near_dedup, substring_dedup
from shoppulse.llm.queries import ranks_path
from shoppulse.session import run_dir
from shoppulse.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters; without labelled ones nothing is known, and all stay."""
    trees = language_id.train(docs)
    if not trees.languages:
        return docs
    found = language_id.identify(docs, trees)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    others = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents with nothing else."""
    cut = substring_dedup.remove_repeats(docs)
    return (cut.where("n_removed = 0 or n_removed < n_words")
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put the documents into an order that keeps each source near its share of the mix."""
    return mixing.in_mixed_order(mixing.mix(docs)).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of each document in mixed order, and whether they decode to its text.

    Files are read in any order, so ``mix_block`` and ``mix_place`` carry the order along.
    """
    mixed = mixing.mix(docs).orderBy("mix_block", "mix_place")
    encoded = bpe.encode_checked(
        mixed.select("doc_id", "lang", "source", "mix_block", "mix_place", "text"), ranks_path())
    return encoded.select("doc_id", "lang", "source", "mix_block", "mix_place", "token_ids",
                          F.size("token_ids").cast("long").alias("n_tokens"), "exact")


STAGES = [("language", known_language), ("near_duplicates", one_of_each_group),
          ("repeated_passages", without_repeats), ("source_mix", mixed_sources),
          ("tokens", tokens)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder."""
    docs, folder = read_table(spark, base_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
