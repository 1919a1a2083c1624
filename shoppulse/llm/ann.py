"""Nearest neighbours by cosine, with an adaptive scan over blocks of dimensions.

Vectors are dealt to the lists of their nearest centroids, and each query searches the
lists nearest to it.  In a list, vectors are rotated at random and read in blocks of
dimensions.  After each block the partial distance, scaled up to all dimensions, is an
estimate with a known spread: candidates that are farther than the best found so far
beyond chance are given up.  What remains is measured exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

COLUMNS = 16  # dimensions read between two tests
CERTAINTY = 2.1  # spreads by which an estimate must miss
BLOCK_ROWS = 4096  # most vectors of a list, or queries to it, that one call holds


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same for each size."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def centroids(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means over a sample of unit vectors."""
    centers = sample[np.random.default_rng(1).choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        own = (sample @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, own, sample)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centers[filled] = unit(sums[filled])
    return centers


def scan(queries: np.ndarray, vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """For each rotated unit query the places of vectors that may be among its ``k`` nearest."""
    size, found = vectors.shape[1], []
    norms = [np.square(vectors[:, at:at + COLUMNS]).sum(axis=1) for at in range(0, size, COLUMNS)]
    first = np.add(norms[0], np.square(queries[:, :COLUMNS]).sum(axis=1)[:, None]) \
        - 2 * queries[:, :COLUMNS] @ vectors[:, :COLUMNS].T
    for query, partial in zip(queries, first):
        start = np.argpartition(partial, min(2 * k, len(partial)) - 1)[:2 * k]
        near = np.sort(np.square(vectors[start] - query).sum(axis=1))
        bound = near[k - 1] if len(near) >= k else np.inf
        alive = np.arange(len(vectors))
        for i, at in enumerate(range(COLUMNS, size + COLUMNS, COLUMNS)):
            read = min(at, size)
            spread = 1 + CERTAINTY / np.sqrt(read) if read < size else 1 + 1e-9
            stay = partial * (size / read) <= bound * spread ** 2 + 1e-12
            alive, partial = alive[stay], partial[stay]
            if read < size:
                part = slice(at, at + COLUMNS)
                partial = partial + norms[i + 1][alive] + np.square(query[part]).sum() \
                    - 2 * vectors[alive, part] @ query[part]
        if len(alive) > k:
            alive = alive[partial <= np.partition(partial, k - 1)[k - 1] + 1e-9]
        found.append(alive)
    return found


def probes_for(sample: np.ndarray, centers: np.ndarray, k: int, recall: float) -> int:
    """The least number of lists that finds ``recall`` of the neighbours within the sample."""
    queries = sample[:200]
    alike = queries @ sample.T
    alike[np.arange(len(queries)), np.arange(len(queries))] = -2
    near = np.argpartition(-alike, min(k, len(sample) - 1) - 1, axis=1)[:, :k]
    lists = (sample @ centers.T).argmax(axis=1)
    order = np.argsort(np.argsort(-(queries @ centers.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(order, lists[near], axis=1).ravel())
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", sample_rows: int = 8000,
            recall: float = 0.97) -> DataFrame:
    """``query_id, rank, <id_col>, score`` of the ``k`` nearest vectors of each query.

    ``queries`` has the same columns as ``vectors``; a query is no neighbour of itself.
    The score is the cosine in double precision; ties go to the smaller id.  Vectors that
    are null, zero, of another than the most common length, or hold null or non-finite
    parts take no part.  Centroids and the number of lists to search are fitted on at most
    about ``sample_rows`` vectors; every vector is indexed.  A query whose nearest lists are
    short searches further ones until they hold ``k`` other vectors.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    good = (f"size({vector_col}) > 0 and {id_col} is not null and forall({vector_col}, x -> "
            "x is not null and not isnan(x) and abs(x) < double('infinity')) "
            f"and exists({vector_col}, x -> x != 0)")

    def clean(df: DataFrame) -> DataFrame:
        return df.where(good).select(F.col(id_col).alias("id"),
                                     F.col(vector_col).cast("array<double>").alias("v"))

    rows, asked = clean(vectors), clean(queries)
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
    size, total = sizes["n"], sizes["count"]
    rows, asked = rows.where(F.size("v") == size), asked.where(F.size("v") == size)
    # Of equal vectors only the k + 1 smallest ids can be among the nearest of any query.
    copies = Window.partitionBy("v").orderBy("id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    rows = rows.drop("copy")
    steps = 1 << 30
    picked = rows.where(F.pmod(F.xxhash64("v"), F.lit(steps)) < min(steps, steps * sample_rows // total))
    sample = picked.select("v").limit(2 * sample_rows).toPandas()["v"]
    sample = unit(np.stack(sample)) if len(sample) else np.eye(1, size)
    centers = centroids(sample, int(max(1, min(len(sample) / 30, np.sqrt(total) / 4))))
    probes = probes_for(sample, centers, k, recall) if len(sample) > 1 else 1
    turn = rotation(size)

    def lists(count: int, held: np.ndarray | None = None):
        """The ``count`` nearest lists, and more while they have ``held`` too few rows."""
        @F.pandas_udf("array<int>")
        def near(v: pd.Series) -> pd.Series:
            alike = -(unit(np.stack(v)) @ centers.T) if len(v) else np.zeros((0, len(centers)))
            order = np.argsort(alike, axis=1).astype(np.int32)
            counts = np.full(len(v), count)
            if held is not None:  # the query itself may be one of the rows
                counts = np.maximum(counts, 1 + (np.cumsum(held[order], axis=1) <= k).sum(axis=1))
            return pd.Series([row[:most] for row, most in zip(order, counts)], dtype=object)
        return near("v")

    def blocks(df: DataFrame, own: str, other: str) -> DataFrame:
        """Deal rows to one of the list's own blocks and to each block of the other side."""
        shape = spark.createDataFrame(counts, "list int, row_blocks int, query_blocks int")
        return (df.join(F.broadcast(shape), "list")
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))))

    stored = rows.withColumn("list", lists(1)[0])
    held = np.zeros(len(centers), dtype=np.int64)
    for row in stored.groupBy("list").count().collect():  # one row for each list
        held[row["list"]] = row["count"]
    sought = asked.withColumn("list", F.explode(lists(probes, held)))
    counts = [(row["list"], -(-int(held[row["list"]]) // BLOCK_ROWS), -(-row["count"] // BLOCK_ROWS))
              for row in sought.groupBy("list").count().collect() if held[row["list"]]]

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            base, wanted = np.stack(left["v"]), np.stack(right["v"])
            ids, norms = left["id"].to_numpy(), np.sqrt(np.square(base).sum(axis=1))
            for query, vector, near in zip(right["id"], wanted,
                                           scan(unit(wanted) @ turn, unit(base) @ turn, k + 1)):
                near = near[ids[near] != query]
                score = (base[near] * vector).sum(axis=1) / (norms[near]
                                                             * np.sqrt(np.square(vector).sum()))
                best = np.lexsort((ids[near], -score))[:k]
                out += zip([query] * len(best), ids[near][best], score[best])
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    block = ["list", "row_block", "query_block"]
    found = (blocks(stored, "row_block", "query_block").groupBy(block)
             .cogroup(blocks(sought, "query_block", "row_block").groupBy(block))
             .applyInPandas(search, f"query_id {kind}, id {kind}, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
