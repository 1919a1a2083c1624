"""Keyed tables on plain Parquet: idempotent batch upserts, compaction, backfill.

Parquet has no MERGE, so a keyed table is stored append-only and read through
a reduction that keeps one row per key (the least or greatest ``order_cols``).
Layout under ``root``::

    [<partition_col>=<value>/]kt_gen=0/kt_batch=<batch>/part-*.parquet
    [<partition_col>=<value>/]kt_gen=<g>/kt_batch=compacted/part-*.parquet
    [<partition_col>=<value>/]kt_gen=<g>/_COMMITTED

* A batch is written into its own ``kt_batch`` folder with dynamic partition
  overwrite, so writing the same batch again replaces exactly its own files:
  a replayed micro-batch or a rerun leaves the table unchanged.  A write looks at
  no other folder, however large the table is.
* Compaction and backfill write a whole new generation ``kt_gen`` of a
  partition into new folders and then add a ``_COMMITTED`` marker, which names the
  batches that the generation holds.  Readers take, per partition, the highest
  committed generation and every batch it does not name.  So batches written
  meanwhile stay, readers switch from one whole day to the next whole day, and no
  path that is being read is ever overwritten.  One compaction runs at a time.
* Reading with a partition list lists and reads only those partitions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.sources import fs

GEN = "kt_gen"
BATCH = "kt_batch"
MARKER = "_COMMITTED"
SCHEMA_FILE = "_schema.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def batch_name(batch_id: int | str) -> str:
    """Folder name of a batch: zero-padded numbers sort in batch order."""
    return f"b{batch_id:012d}" if isinstance(batch_id, int) else str(batch_id)


@dataclass
class Generations:
    """What is stored of one partition: the batches of each generation, and what readers use."""

    batches: dict[int, set[str]] = field(default_factory=dict)
    visible: int = 0
    highest: int = 0
    folded: set[str] = field(default_factory=set)  # batches that the visible generation holds


class KeyedTable:
    """A table with one visible row per key.

    ``keep='first'`` keeps the row with the least ``order_cols`` (then the least
    remaining values, so ties are settled the same way every time);
    ``keep='last'`` keeps the greatest.  With ``tombstone_col``, a winning row
    whose flag is true hides the key from readers (it is kept in storage, so
    it still beats older versions in other partitions).
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str],
                 order_cols: list[str], keep: str = "first",
                 partition_col: str | None = None, sort_within: list[str] | None = None,
                 tombstone_col: str | None = None):
        if keep not in ("first", "last"):
            raise ValueError("keep must be 'first' or 'last'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.order_cols = order_cols
        self.keep = keep
        self.partition_col = partition_col
        self.sort_within = sort_within or []
        self.tombstone_col = tombstone_col
        self._written: set[tuple[int, str]] = set()

    # -- reduction -------------------------------------------------------
    def reduce(self, df: DataFrame) -> DataFrame:
        """One row per key: the winning row by ``order_cols``.

        One aggregate on the keys with map-side partial aggregation; the winner
        is a struct, so Spark runs it sort-based, which spills rather than fails.
        """
        values = [c for c in df.columns if c not in self.keys and c not in (GEN, BATCH)]
        ordered = self.order_cols + [c for c in values if c not in self.order_cols]
        if not ordered:
            return df.select(*self.keys).dropDuplicates(self.keys)
        pick = F.min if self.keep == "first" else F.max
        winner = pick(F.struct(*ordered)).alias("w")
        return df.groupBy(*self.keys).agg(winner).select(
            *self.keys, *[F.col(f"w.{c}").alias(c) for c in values])

    # -- layout ----------------------------------------------------------
    def _folder(self, value: str | None, gen: int) -> str:
        """Folder of a generation of one partition (a null partition value as None)."""
        if not self.partition_col:
            return f"{self.root}/{GEN}={gen}"
        return f"{self.root}/{self.partition_col}={value if value is not None else NULL_PARTITION}/{GEN}={gen}"

    def partition_values(self) -> list[str | None]:
        """Partition values present in the table (a null partition as None)."""
        return sorted(self._generations(), key=lambda v: (v is None, str(v)))

    def batch_partitions(self, batch_id: int | str) -> list[str | None]:
        """The partitions that a batch has written to, from their folder names."""
        found = fs.glob(self.spark, f"{self._pattern(None)}/{GEN}=0/{BATCH}={batch_name(batch_id)}")
        values = [path.rstrip("/").split("/")[-3].split("=", 1)[1] for path in found]
        return [None if value == NULL_PARTITION else value for value in values]

    def _pattern(self, partitions: list[str] | None) -> str:
        if not self.partition_col:
            return self.root
        if partitions is None:
            return f"{self.root}/{self.partition_col}=*"
        values = ",".join(p if p is not None else NULL_PARTITION for p in partitions)
        return f"{self.root}/{self.partition_col}={{{values}}}"

    def _generations(self, partitions: list[str] | None = None) -> dict[str | None, Generations]:
        """What is stored of each partition, from two listings and the newest markers."""
        if self.partition_col and partitions == []:
            return {}
        base, out = self._pattern(partitions), {}
        for name in (f"{BATCH}=*", MARKER):
            for path in fs.glob(self.spark, f"{base}/{GEN}=*/{name}"):
                *_, part, gen, leaf = path.rstrip("/").split("/")
                value = part.split("=", 1)[1] if self.partition_col else None
                found = out.setdefault(None if value == NULL_PARTITION else value, Generations())
                gen = int(gen.split("=", 1)[1])
                if leaf == MARKER:
                    found.visible = max(found.visible, gen)
                else:
                    found.batches.setdefault(gen, set()).add(leaf.split("=", 1)[1])
                found.highest = max(found.highest, gen)
        for value, found in out.items():
            if found.visible:
                marker = fs.read_text(self.spark, f"{self._folder(value, found.visible)}/{MARKER}")
                found.folded = set(json.loads(marker))
        return out

    def _save_schema(self, df: DataFrame) -> None:
        path = f"{self.root}/{SCHEMA_FILE}"
        if not fs.exists(self.spark, path):
            schema = T.StructType([f for f in df.schema.fields if f.name not in (GEN, BATCH)])
            fs.write_text(self.spark, path, schema.json())

    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(fs.read_text(self.spark,
                                                             f"{self.root}/{SCHEMA_FILE}")))

    def _write(self, df: DataFrame) -> None:
        """Write into the batch's folders; a rebalance hint groups rows by folder.

        Adaptive execution sizes the rebalanced partitions (small ones merged,
        skewed ones split), so each folder gets a few well-sized files instead
        of one file per task.  ``sort_within`` orders rows inside each file so
        that range filters on those columns skip row groups.
        """
        cols = ([self.partition_col] if self.partition_col else []) + [GEN, BATCH]
        hinted = df.hint("rebalance", self.partition_col) if self.partition_col \
            else df.hint("rebalance")
        if self.sort_within:
            hinted = hinted.sortWithinPartitions(*self.sort_within)
        (hinted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*cols).parquet(self.root))

    # -- writes ----------------------------------------------------------
    def write_batch(self, df: DataFrame, batch_id: int | str, reduce: bool = True) -> None:
        """Upsert one batch.  Rewriting the same batch id leaves the table unchanged.

        With ``reduce=False`` the batch is stored as it is: for batches that
        already hold one row per key, and for append-only stores whose readers
        use ``stored`` and tolerate repeated keys.
        """
        self._save_schema(df)
        reduced = self.reduce(df) if reduce else df
        self._write(reduced.withColumn(GEN, F.lit(0)).withColumn(BATCH, F.lit(batch_name(batch_id))))
        self._written.add((0, batch_name(batch_id)))

    def _write_generation(self, rows: DataFrame, before: dict[str | None, Generations]) -> None:
        """Write ``rows`` as the next generation, which stands for all batches of ``before``."""
        gen = max([found.highest for found in before.values()], default=0) + 1
        self._write(rows.withColumn(GEN, F.lit(gen)).withColumn(BATCH, F.lit("compacted")))
        self._written.add((gen, "compacted"))
        new = {value for value, found in self._generations().items() if gen in found.batches}
        for value in {*before, *new}:
            held = before.get(value, Generations())
            fs.write_text(self.spark, f"{self._folder(value, gen)}/{MARKER}",
                          json.dumps(sorted(held.folded | held.batches.get(0, set()))))

    def replace_all(self, df: DataFrame) -> None:
        """Replace the whole table with ``df`` (a backfill).

        The rows go into a new generation of every partition; partitions that
        ``df`` does not have get an empty committed generation, which removes
        them for readers.  Each partition switches only once it is complete.
        Batches written during the backfill are kept.
        """
        self._save_schema(df)
        before = self._generations()
        self._write_generation(self.reduce(df), before)

    def compact(self, partitions: list[str] | None = None) -> None:
        """Rewrite partitions into one stored row per key, in new folders.

        Without a list, the whole table is rewritten and tombstones go as well: first
        all versions they hide are gone for readers, then they are.
        """
        before = self._generations(partitions)
        if not before:
            return
        self._write_generation(self.reduce(self._read_paths(self._paths(before))), before)
        if partitions is None and self.tombstone_col:
            hiding = self.stored().where(F.col(self.tombstone_col))
            values = ([row[0] for row in hiding.select(F.col(self.partition_col).cast("string"))
                       .distinct().collect()] if self.partition_col
                      else [None] if not hiding.isEmpty() else [])
            before = self._generations(values if self.partition_col else None) if values else {}
            if before:
                kept = self.reduce(self._read_paths(self._paths(before))).where(
                    ~F.coalesce(F.col(self.tombstone_col), F.lit(False)))
                self._write_generation(kept, before)

    def remove_replaced(self, keep_ms: int) -> list[str]:
        """Clear out batches and generations that were replaced ``keep_ms`` ago or earlier.

        Readers that started before may still use newer ones.  Only folders that this
        object has written are removed; the paths of the others are returned.
        """
        others = []
        for value, found in self._generations().items():
            if not found.visible:
                continue
            since = fs.modified_ms(self.spark, f"{self._folder(value, found.visible)}/{MARKER}")
            if fs.now_ms() - since < keep_ms:
                continue
            for gen, batches in found.batches.items():
                for batch in batches & found.folded if gen == 0 else batches:
                    if gen < found.visible:
                        path = f"{self._folder(value, gen)}/{BATCH}={batch}"
                        if (gen, batch) in self._written:
                            fs.remove(self.spark, path)
                        else:
                            others.append(path)
        return sorted(others)

    # -- reads -----------------------------------------------------------
    def _paths(self, generations: dict[str | None, Generations]) -> list[str]:
        paths = []
        for value, found in sorted(generations.items(), key=lambda kv: str(kv[0])):
            if found.visible in found.batches:
                paths.append(self._folder(value, found.visible))
            if found.visible:
                paths += [f"{self._folder(value, 0)}/{BATCH}={batch}"
                          for batch in sorted(found.batches.get(0, set()) - found.folded)]
        return paths

    def visible_paths(self, partitions: list[str] | None = None) -> list[str]:
        """Folders readers see: each partition's newest generation and later batches."""
        return self._paths(self._generations(partitions))

    def _read_paths(self, paths: list[str]) -> DataFrame:
        full = self.schema()
        if self.partition_col:
            full = T.StructType([f for f in full.fields if f.name != self.partition_col]
                                + [full[self.partition_col]])
        full = full.add(GEN, T.IntegerType()).add(BATCH, T.StringType())
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.root).parquet(*paths)

    def stored(self, partitions: list[str] | None = None,
               exclude_batch: int | str | None = None, where=None) -> DataFrame:
        """Stored rows that readers see, before the per-key reduction.

        ``where`` filters rows before anything else, so a range on a column the
        files are sorted by reaches the Parquet reader and skips row groups; it
        must depend only on the key (or be constant per key).
        """
        df = self._read_paths(self.visible_paths(partitions))
        if where is not None:
            df = df.where(where)
        if exclude_batch is not None:
            df = df.where(F.col(BATCH) != F.lit(batch_name(exclude_batch)))
        return df

    def read(self, partitions: list[str] | None = None, exclude_batch: int | str | None = None,
             where=None, include_tombstones: bool = False) -> DataFrame:
        """One row per key."""
        reduced = self.reduce(self.stored(partitions, exclude_batch, where))
        if self.tombstone_col and not include_tombstones:
            reduced = (reduced.where(~F.coalesce(F.col(self.tombstone_col), F.lit(False)))
                       .drop(self.tombstone_col))
        return reduced

    def exists(self) -> bool:
        return fs.exists(self.spark, f"{self.root}/{SCHEMA_FILE}")
