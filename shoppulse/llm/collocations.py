"""Phrases whose words keep company, mined from a weighted de Bruijn graph of word runs.

Only the longest runs are counted in the texts.  A run of ``longest`` words is an edge that
joins two overlapping nodes, its first and its last ``longest - 1`` words, and weighs as much
as it occurs.  A node then occurs as often as its outgoing edges do together, plus the times
a piece of text ends with it; going on in this way gives the counts of all shorter runs.

Texts are cut into pieces at ``. , ; : ! ?`` and line ends; no run crosses such a place.
Everything is counted for each language on its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import shared_dir

UNKNOWN_LANGUAGE = "und"
BATCH_CHARS = 1 << 24  # text whose runs are added up in a task before they are passed on
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_BYTES = bytes(0x2E if byte in _PIECE_ENDS else byte for byte in range(256)).lower()


def _edges(texts: list[str | None], longest: int) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """The weighted edges of some texts: first node, last word and how often they occur.

    One run starts at every word.  Where a piece ends before it has ``longest`` words, the
    last word is missing and the node is the rest of the piece.
    """
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    end = numbers[b"."]  # no word holds this sign, so it can stand for the end of a piece
    words = np.concatenate([np.fromiter(map(numbers.__getitem__, (
        (text or "").encode().translate(_BYTES) + b".").replace(b".", b" . ").split()), np.int64)
        for text in texts])
    runs = [words]
    for step in range(1, longest):
        following = np.concatenate([words[step:], np.full(min(step, len(words)), end)])
        runs.append(np.where(runs[-1] == end, end, following))
    runs = [run[words != end] for run in runs]
    # Words are joined step by step, so that no code passes the number of words squared.
    code, parts = runs[0], [np.arange(len(numbers))]
    for run in runs[1:]:
        known, code = np.unique(code * len(numbers) + run, return_inverse=True)
        parts = [part[known // len(numbers)] for part in parts] + [known % len(numbers)]
    # A word is stored with a blank before it and an end as nothing: a run is its parts joined.
    spelled = pa.array([b"", *(b" " + word for word in list(numbers)[1:])], pa.binary()).cast(
        pa.string())
    *node, last = [spelled.take(pa.array(part)) for part in parts]
    return pc.binary_join_element_wise(*node, ""), last, np.bincount(code, minlength=len(last))


def count_runs(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text",
               lang_col: str = "lang") -> DataFrame:
    """``lang, run, size, n`` of all runs of up to ``longest`` words that occur ``least`` times.

    A run is its words, each behind a blank; ``size`` counts them.  The empty run of size 0
    holds the number of all words.  Null texts are empty; a null language is ``und``.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[lang].append(text.as_py())
                size += len(held[lang][-1] or "")
                if size >= BATCH_CHARS:
                    yield from edges_of(held)
                    held, size = defaultdict(list), 0
        yield from edges_of(held)

    def edges_of(held: dict) -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            node, last, n = _edges(texts, longest)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), node, last, pa.array(n)],
                names=["lang", "node", "last", "n"])

    rows = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                       F.col(text_col).alias("text"))
    edges = rows.mapInArrow(counted, "lang string, node string, last string, n long").repartition(
        "lang", "node")
    # Every level uses all columns and filters only what it has added up.  So all of them read
    # one shuffle, where the edges of a node meet, each already added up over millions of words.
    levels = []
    for size in range(longest, -1, -1):
        run = (F.concat("node", "last") if size == longest else F.col("node") if size == longest - 1
               else F.substring_index("node", " ", size + 1))
        keys = ["lang", "node", "last"] if size == longest else ["lang", run.alias("run")]
        level = edges.groupBy(*keys).agg(F.sum("n").alias("n"), F.count("last").alias("edges"))
        whole = F.regexp_count(run if size == longest else "run", F.lit(" ")) == size
        common = F.when(whole, F.col("n")).otherwise(-1) >= (least if size else 0)
        levels.append(level.where(common & (F.col("edges") > 0)).select(
            "lang", (run if size == longest else F.col("run")).alias("run"),
            F.lit(size).alias("size"), "n"))
    return reduce(DataFrame.union, levels)


def fixed_phrases(runs: DataFrame) -> DataFrame:
    """``lang, run, fixed_phrase``: the unary paths of the graph, each joined to one phrase.

    Two edges belong to one path if the node between them has no other edge and no piece
    starts or ends there: it occurs as often as either.  ``runs`` are those of ``count_runs``.
    Edges outside such paths have no row.
    """
    shared_dir(runs.sparkSession)
    longest = runs.agg(F.max("size")).first()[0] or 0
    edges = runs.where(F.col("size") == longest).select(
        "lang", "run", "n", F.substring_index("run", " ", longest).alias("head"),
        F.concat(F.lit(" "), F.substring_index("run", " ", 1 - longest)).alias("tail"))
    nodes = runs.where(F.col("size") == longest - 1).select("lang", F.col("run").alias("tail"), "n")
    following = edges.select("lang", F.col("head").alias("tail"), "n", F.col("run").alias("to"))
    linked = (edges.select("lang", "run", "tail", "n").join(nodes, ["lang", "tail", "n"])
              .join(following, ["lang", "tail", "n"]).select("lang", "run", "to"))
    ends = linked.select("lang", F.col("to").alias("run")).join(linked, ["lang", "run"], "left_anti")
    # Every edge looks up where its target leads, so the distance covered doubles each time.
    paths = linked.withColumn("steps", F.lit(1)).union(
        ends.select("lang", "run", F.col("run").alias("to"), F.lit(0))).checkpoint()
    while True:
        further = paths.select("lang", F.col("run").alias("to"), F.col("to").alias("next"),
                               F.col("steps").alias("more"))
        longer = paths.join(further, ["lang", "to"]).select(
            "lang", "run", F.col("next").alias("to"), (F.col("steps") + F.col("more")).alias("steps"))
        longer = longer.checkpoint()
        done = longer.agg(F.sum("steps")).first() == paths.agg(F.sum("steps")).first()
        paths = longer
        if done:
            break
    last_word = F.concat(F.lit(" "), F.substring_index("run", " ", -1))
    phrases = paths.groupBy("lang", "to").agg(
        F.max_by("run", "steps").alias("start"),
        F.sort_array(F.collect_list(F.struct((-F.col("steps")).alias("at"), last_word.alias("word")))
                     ).alias("words"))
    whole = F.concat("start", F.array_join(F.slice("words.word", F.lit(2), F.size("words")), ""))
    return paths.join(phrases.select("lang", "to", F.ltrim(whole).alias("fixed_phrase")),
                      ["lang", "to"]).select("lang", "run", "fixed_phrase")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, percent: int = 50,
                 most: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``most`` phrases of each language whose words occur together most strongly.

    Columns: ``lang, rank, phrase, a, l, r, n, score, fixed_phrase``.  A phrase of ``a``
    occurrences is cut in two parts that occur ``l`` and ``r`` times; the score is that of its
    weakest cut, ``1000000 * a * a div (l * r)``.  Phrases that mostly, in ``percent`` of a
    hundred cases or more, stand inside one longer phrase are left out.  ``fixed_phrase`` is the
    longer passage, if any, that surrounds the phrase wherever it occurs.
    """
    shared_dir(docs.sparkSession)
    runs = count_runs(docs, longest, least, text_col, lang_col).checkpoint()
    counts = runs.where("size > 0").select("lang", "run", "n")
    phrases = runs.where("size > 1").withColumnRenamed("n", "a")

    cuts = (phrases.select("lang", "run", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1))
                           .alias("k"))
            .withColumn("first", F.expr("substring_index(run, ' ', k + 1)"))
            .withColumn("rest", F.expr("substring(run, length(first) + 1)"))
            .join(counts.toDF("lang", "first", "l"), ["lang", "first"])
            .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"]))
    wide = "cast({} as decimal(38, 0))".format
    score = F.expr(f"({wide(1000000)} * {wide('a')} * {wide('a')}) div ({wide('l')} * {wide('r')})")
    scored = cuts.groupBy("lang", "run", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""flatten(transform(sequence(2, size - 1), words -> transform(
        sequence(2, size - words + 2),
        start -> concat(' ', array_join(slice(split(run, ' '), start, words), ' ')))))""")
    covered = (phrases.where("size > 2").select("lang", "a", F.explode(inner).alias("run"))
               .groupBy("lang", "run").agg(F.max("a").alias("longer")))
    kept = scored.join(covered, ["lang", "run"], "left").where(
        F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True)))

    phrase = F.ltrim("run")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), phrase)
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    total = runs.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return (best.join(total, "lang").join(fixed_phrases(runs), ["lang", "run"], "left")
            .select("lang", "rank", phrase.alias("phrase"), "a", "cut.l", "cut.r", "n",
                    "cut.score", "fixed_phrase"))
