"""The corpus operations applied to whole tables, each taking ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import (ann, bpe, collocations, hidden_markov, language_id, licenses,
                           lz_fingerprint, mixing, near_dedup, search, substring_dedup, url_filter, warc)
from shoppulse.sources.tables import read_table

#: Rules of the crawl: a host with its subdomains, and the start of the path.
SITE_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"),
              ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"))
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2",
                   "cc by nc": "cc-by-nc"}
PAGE_DATE = "2025-01-01T00:00:00Z"


def ranks_path(folder: str | None = None) -> str:
    """The byte-level BPE rank file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document with its set size, the group it belongs to and whether it stays."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of each document's token ids and decoded bytes."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"]).select(
        "doc_id", bpe.round_trip(F.col("text"), ranks_path(), packed=True).alias("tokens"))
    return docs.select("doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("tokens.ids", 256).alias("ids_sha256"),
                       F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    return ann.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def derived_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The WARC metadata and conversion record of every page."""
    pages = read_table(spark, base_dir, "pages", ["page_id", "url", "html"])
    return warc.derive(warc.page_responses(pages, PAGE_DATE), "page_id")


def phrase_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document."""
    docs = lz_fingerprint.compare_edited(read_table(spark, base_dir, "documents",
                                                    ["doc_id", "text"]))
    return docs.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                       "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the site rule that says so."""
    rules = [url_filter.site_rule(*rule) for rule in SITE_RULES] + list(url_filter.UNWANTED)
    return url_filter.judge(read_table(spark, base_dir, "pages", ["page_id", "url"]), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of the rest."""
    docs = substring_dedup.remove_repeats(read_table(spark, base_dir, "documents",
                                                     ["doc_id", "text"]))
    return docs.select("doc_id", "n_words", "n_removed",
                       F.sha2(substring_dedup.joined_words(F.col("text")), 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of each document in a mix that keeps every source near its target share."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "source"])
    return mixing.mix(docs)


def license_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses that each document states, and where the known phrases stand."""
    docs = licenses.scan(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                         LICENSE_PHRASES)
    phrases = F.filter("licenses", lambda x: x["phrase"])

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")

    return docs.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first_word"]).alias("first_word"),
        F.array_max(phrases["first_word"]).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.when(F.exists("licenses", lambda x: x["certain"]), 1.0)
        .when(F.size("licenses") > 0, 0.5).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned without the fold that is held out."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "lang"]).withColumn(
        "held_out", language_id.held_out(F.col("doc_id")))
    trees = language_id.train(docs.where("not held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), trees).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    index = search.build_index(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return search.search(index, read_table(spark, base_dir, "benchmark", ["item_id", "text"]))


def frequent_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return collocations.collocations(read_table(spark, base_dir, "documents", ["text", "lang"]))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable each document is to a model that has not seen one fold of them."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = hidden_markov.train(docs.where(~held_out))
    return hidden_markov.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
