"""Near-duplicate documents by a chosen-path set similarity join.

Each document is a set of word shingles with a signature of minwise tokens.  Trees
branch the documents: every node picks one or two signature places at random (4/3 on
average, the inverse of the similarity sought) and sends each document to the children
named by its tokens there.  Similar documents share tokens and so tend to stay together.
Nodes of few documents are compared exhaustively, larger ones branch again before.
At this rate a pair at the similarity sought only just stays together, and every further
level loses some.  So large nodes of the first level branch into ``WIDE`` children, which
leaves enough for all later levels: with several independent trees, the chance to miss a
similar pair is under one in a thousand even if all nodes it shares are large.

In every node all documents are first compared with its most central one, which links
most of a group of near copies at the cost of one comparison for each.  Nodes whose
documents then belong together are done.  Small nodes compare the pairs that sketches
allow; larger ones are dealt out in pairs of blocks, each compared with one matrix
product that returns a single link for each document.  So no step makes a row for every
pair of a large group.  Each link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.text import mix, shingle_set
from shoppulse.operators.graph import connected_components
from shoppulse.session import shared_dir

PLACES = 128
TREES = 7
WIDE = 6  # children of a large node of the first level; at 0.75 the last level misses 0.04 %
SMALL_NODE = 32
LARGE_NODE = 4096  # nodes of more documents branch again
DEPTH = 8  # levels after which nodes of any size are compared exhaustively
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1 << 18
#: Most of 128 one-bit sketch places that may differ: 16 are expected at a similarity of
#: 0.75, with a standard deviation of 3.7.
SKETCH_DISTANCE = 30
_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 2**31, PLACES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, PLACES, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of the set under each of ``PLACES`` hash functions."""
    least = np.full(PLACES, 0xFFFFFFFF, dtype=np.uint32)
    tokens = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(tokens), 4096):
        np.minimum(least, (tokens[i:i + 4096, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def _describe(docs: DataFrame, words: int, kind: str) -> DataFrame:
    """Set size, set hashes, signature and one-bit sketch of each document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                shingles = shingle_set(text, words)
                least = signature(shingles)
                bits = np.packbits(mix(least.astype(np.uint64)) & np.uint64(1) == 1).view(np.int64)
                rows.append((key, len(shingles), int(shingles.sum(dtype=np.uint64).view(np.int64)),
                             int(mix(shingles).sum(dtype=np.uint64).view(np.int64)),
                             int(bits[0]), int(bits[1]), least.view(np.int32)))
            yield pd.DataFrame(rows, columns=["id", "size", "sum1", "sum2", "bits1", "bits2",
                                              "tokens"])

    return docs.mapInPandas(run, f"id {kind}, size long, sum1 long, sum2 long, bits1 long, "
                                 "bits2 long, tokens array<int>")


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for first, second in zip(batch["text_a"], batch["text_b"]):
                one, two = shingle_set(first, words), shingle_set(second, words)
                common = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * common >= percent * (len(one) + len(two) - common))
            yield batch.loc[linked, ["a", "b"]]

    kind = pairs.schema["a"].dataType.simpleString()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    found = texts.join(wanted, "id", "left_semi")
    return (pairs.join(found.toDF("a", "text_a"), "a").join(found.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInPandas(run, f"a {kind}, b {kind}"))


def _children(cells: DataFrame, level: int) -> DataFrame:
    """Send ``cell, node, tokens`` on to child cells: ``WIDE`` on level 2, else one or two."""
    def child(salt: int):
        place = F.pmod(F.xxhash64("cell", F.lit(salt)), F.lit(PLACES)).cast("int")
        return F.xxhash64("cell", place, F.col("tokens")[place])

    if level == 2:
        children = F.array(*[child(salt) for salt in range(1, WIDE + 1)])
    else:
        second = F.when(F.pmod(F.xxhash64("cell", F.lit(0)), F.lit(3)) == 0, child(2))
        children = F.array_compact(F.array(child(1), second))
    return cells.select(F.explode(children).alias("cell"), "node").distinct()


def _with_sketches(cells: DataFrame, sketches: DataFrame) -> DataFrame:
    """Cells of several documents, with sketches and a ``weight`` that central ones have most of.

    A document close to many others shares its cells with many.
    """
    several = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("company")).where("company > 1")
    return (cells.join(several, "cell")
            .withColumn("weight", F.sum("company").over(Window.partitionBy("node")))
            .drop("company").join(sketches, "node"))


def _like(first: str, second: str, percent: int) -> str:
    """The condition that sketches and set sizes allow two documents to be linked."""
    return (f"bit_count({first}.bits1 ^ {second}.bits1) + bit_count({first}.bits2 ^ {second}.bits2)"
            f" <= {SKETCH_DISTANCE} and 100 * least({first}.size, {second}.size)"
            f" >= {percent} * greatest({first}.size, {second}.size)")


def _hub_pairs(cells: DataFrame, percent: int) -> DataFrame:
    """Pair every document of a cell with its most central one."""
    hubs = cells.groupBy("cell").agg(
        F.max(F.struct("weight", F.xxhash64("node").alias("order"), "node", "size", "bits1",
                       "bits2")).alias("hub"))
    return (cells.alias("x").join(hubs, "cell")
            .where("x.node != hub.node and " + _like("x", "hub", percent))
            .select(F.least("x.node", "hub.node").alias("a"),
                    F.greatest("x.node", "hub.node").alias("b")))


def _all_pairs(cells: DataFrame, percent: int) -> DataFrame:
    """All pairs of a cell that may be linked and do not belong together yet."""
    return (cells.alias("x").join(cells.alias("y"), "cell")
            .where("x.node < y.node and x.component != y.component and " + _like("x", "y", percent))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links of similar sets lead to."""
    sizes = np.array([len(one) for one in sets], dtype=np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        common += held @ held.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    group = np.arange(len(sets))
    while True:
        least = np.where(linked, group, len(sets)).min(axis=1)
        if (least == group).all():
            return group
        group = least


def _block_links(cells: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the documents of each cell in pairs of blocks; links ``a, b`` join its groups."""
    kind = cells.schema["node"].dataType.simpleString()

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["id"], "shingles": [
                shingle_set(text, words).view(np.int64) for text in batch["text"]]})

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        first = linked_groups(list(block["shingles"]), percent)
        pairs = pd.DataFrame({"a": block["node"], "b": block["node"].to_numpy()[first]})
        return pairs[pairs["a"] != pairs["b"]]

    found = (texts.join(cells.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
             .mapInPandas(sets, f"node {kind}, shingles array<long>"))
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_DOCUMENTS),
                        F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    own = F.pmod(F.xxhash64("node", "cell"), "blocks")
    return (cells.withColumn("blocks", blocks)
            .select("cell", "node", own.alias("own"),
                    F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("cell", "node", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"))
            .join(found, "node").groupBy("cell", "low", "high")
            .applyInPandas(compare, f"a {kind}, b {kind}"))


def _still_open(cells: DataFrame, joined: DataFrame) -> DataFrame:
    """The cells whose documents do not all belong together, with ``component`` and sizes.

    Cells of two are left out: their only pair has been compared.
    """
    cells = (cells.join(joined, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    mixed = (cells.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.count(F.lit(1)).alias("members"),
                                       F.sum("size").alias("shingles"))
             .where("low != high and members > 2").select("cell", "members", "shingles"))
    return cells.join(mixed, "cell")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 75) -> DataFrame:
    """``<id_col>, n_shingles, component_id, kept`` of every document.

    Documents are linked if ``100 * common shingles >= percent * all shingles``, and
    ``component_id`` is the least id that links lead to.  ``kept`` marks one document of
    each component.  Texts that are null or without words are linked with nothing.  Rows
    without an id get no component and are kept; rows of equal id count as linked.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = _describe(texts, words, kind).checkpoint()
    same = ["size", "sum1", "sum2"]
    classes = (described.where("size > 0 and id is not null").groupBy(same)
               .agg(F.min("id").alias("node")))
    sets = (described.join(classes.withColumnRenamed("node", "id"), ["id", *same], "left_semi")
            .withColumnRenamed("id", "node").dropDuplicates(["node"]).checkpoint())
    sketches = sets.select("node", "size", "bits1", "bits2")

    tokens = sets.select("node", "tokens")
    cells = _children(tokens.withColumn("cell", F.explode(F.sequence(F.lit(1), F.lit(TREES)))), 1)
    links = None
    for level in range(1, DEPTH + 1):
        cells = _with_sketches(cells, sketches).checkpoint()
        near = _confirm(_hub_pairs(cells, percent).distinct(), texts, words, percent).checkpoint()
        links = near if links is None else links.union(near)
        cells = _still_open(cells, connected_components(links, "a", "b")).checkpoint()
        small = F.col("members") <= SMALL_NODE
        large = (F.col("members") > LARGE_NODE) & F.lit(level < DEPTH)
        pairs = _all_pairs(cells.where(small), percent).distinct()
        links = links.union(_confirm(pairs, texts, words, percent).union(
            _block_links(cells.where(~small & ~large), texts, words, percent)).checkpoint())
        cells = cells.where(large).select("cell", "node")
        if cells.isEmpty():
            break
        cells = _children(cells.join(tokens, "node"), level + 1)
    joined = connected_components(links, "a", "b")

    members = described.join(classes, same, "left").join(joined, "node", "left")
    component = F.coalesce("component", "node", "id")
    return members.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
