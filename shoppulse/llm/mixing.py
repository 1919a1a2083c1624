"""Mixing sources to target weights by fair scheduling of blocks.

The rows of each source are dealt into blocks.  A source with ``a`` of ``m`` parts of
the mix may place its k-th block of a round from slot ``floor(k m / a)`` on and must
by ``ceil((k + 1) m / a)``; each slot takes the open block of earliest deadline.  So at
every slot each source is less than one block away from its target.  A source that
runs out leaves its share to the others in proportion.  The order is worked out once
for each set of sources still running, with SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RANK_ROWS = 20_000  # rows ranked together in one window


def _source(source_col: str) -> Column:
    """The source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def parts(sizes: DataFrame, weights: dict[str, int] | None, total: int) -> DataFrame:
    """``sizes`` (``source, rows``) with whole parts of the mix in ``part``, 1 at least.

    Without weights a source gets parts in proportion to the square root of its rows,
    which lifts small sources without drowning large ones.
    """
    if weights is None:
        root = F.sqrt("rows")
        part = F.round(root * total / F.sum(root).over(Window.partitionBy()))
    else:
        named = [F.when(F.col("source") == f"={name}", part) for name, part in weights.items()]
        part = F.coalesce(*named, F.lit(1))
    return sizes.withColumn("part", F.greatest(part.cast("int"), F.lit(1)))


#: For each slot of a round: the open source of earliest deadline and its block number.
_EARLIEST_DEADLINE = """
aggregate(
  sequence(1, total),
  named_struct('done', transform(need, x -> 0), 'picks', cast(array() as array<int>)),
  (state, slot) -> element_at(transform(
    array(array_min(transform(need, (a, i) ->
      if(a > state.done[i] and state.done[i] * total div a < slot,
         named_struct('deadline', ((state.done[i] + 1) * total + a - 1) div a, 'i', i),
         null))).i),
    pick -> named_struct('done', transform(state.done, (x, i) -> if(i = pick, x + 1, x)),
                         'picks', array_append(state.picks, pick))), 1),
  state -> state.picks)
"""


def schedule(sizes: DataFrame) -> DataFrame:
    """The slot of every block: ``source, since, first_slot, round_slots, slot, k``.

    ``sizes`` has ``source, part, blocks``.  A block ``j`` of a source stands in round
    ``j div part`` as its ``k = j mod part``-th.  Rounds from ``since`` to the next such
    value look alike: ``slot`` counts within the round, ``first_slot`` is where round
    ``since`` begins and ``round_slots`` its length.  The table has at most two kinds of
    rounds for each source, each with one row per part.
    """
    one = sizes.agg(F.array_sort(F.collect_list(F.struct("source", "part", "blocks"))).alias("s"))
    starts = F.expr("array_distinct(flatten(transform(s, x -> array(0, x.blocks div x.part, "
                    "x.blocks div x.part + 1))))")
    rounds = (one.select("s", F.explode(starts).alias("since"))
              .withColumn("need", F.expr("transform(s, x -> cast(greatest(0, least(x.part, "
                                         "x.blocks - since * x.part)) as int))"))
              .withColumn("first_slot", F.expr("aggregate(s, 0L, (a, x) -> a + "
                                               "least(x.blocks, since * x.part))"))
              .withColumn("total", F.expr("aggregate(need, 0, (a, x) -> a + x)"))
              .where("total > 0"))
    picks = rounds.select("s", "since", "first_slot", F.expr(_EARLIEST_DEADLINE).alias("picks"))
    return (picks.select("s", "since", "first_slot", F.size("picks").alias("round_slots"),
                         F.posexplode("picks").alias("slot", "i"), "picks")
            .select(F.expr("s[i].source").alias("source"), "since", "first_slot", "round_slots",
                    "slot", F.expr("size(filter(slice(picks, 1, slot), x -> x = i))").alias("k")))


def mix(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id",
        weights: dict[str, int] | None = None, total_parts: int = 200,
        block_rows: int = 20) -> DataFrame:
    """``docs`` with ``mix_block`` and ``mix_place``, whose order is the mixed order.

    Every row is kept once.  Blocks have ``block_rows`` rows, the last of a source
    maybe fewer, and hold the source's rows in an order given by a hash of the id.
    ``weights`` gives parts by source name (1 if missing); a null source is a source of its
    own.  The number of different sources must be moderate, thousands at most.
    """
    rows = docs.drop("mix_block", "mix_place").withColumns(
        {"_source": _source(source_col), "_order": F.xxhash64(F.col(id_col))})
    sizes = rows.groupBy("_source").agg(F.count(F.lit(1)).alias("rows"))
    plan = (parts(sizes.withColumnRenamed("_source", "source"), weights, total_parts)
            .withColumn("blocks", F.expr(f"(rows + {block_rows - 1}) div {block_rows}")))
    # Rank within a source: ranks within ranges of the hash, plus the rows of earlier ranges.
    cells = plan.select(F.col("source").alias("_source"), F.col("part").alias("_part"),
                        F.expr(f"rows div {RANK_ROWS} + 1").alias("_cells"))
    slots = schedule(plan)
    starts = slots.groupBy("source").agg(F.array_sort(F.collect_set("since")).alias("_starts"))
    cells = cells.join(starts.withColumnRenamed("source", "_source"), "_source")
    ranged = rows.join(F.broadcast(cells), "_source").withColumn(
        "_cell", F.expr("cast(floor((_order / 18446744073709551616D + 0.5D) * _cells) as long)"))
    before = (ranged.groupBy("_source", "_cell").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.sum("_rows").over(
                  Window.partitionBy("_source").orderBy("_cell")) - F.col("_rows")).drop("_rows"))
    within = Window.partitionBy("_source", "_cell").orderBy("_order", id_col)
    ranked = (ranged.withColumn("_rank", F.row_number().over(within) - 1)
              .join(before, ["_source", "_cell"])
              .withColumn("_rank", F.col("_rank") + F.col("_before"))
              .withColumn("_block", F.expr(f"_rank div {block_rows}"))
              .withColumns({"_round": F.expr("_block div _part"), "_k": F.expr("_block % _part")})
              .withColumn("_since", F.expr("array_max(filter(_starts, x -> x <= _round))")))
    slots = slots.select(F.col("source").alias("_source"), F.col("since").alias("_since"),
                         F.col("k").cast("long").alias("_k"),
                         *[F.col(x).alias(f"_{x}") for x in ("first_slot", "round_slots", "slot")])
    return (ranked.join(F.broadcast(slots), ["_source", "_since", "_k"])
            .withColumn("mix_block", F.expr("_first_slot + (_round - _since) * _round_slots + _slot"))
            .withColumn("mix_place", F.expr(f"cast(_rank % {block_rows} as int)"))
            .select(*docs.drop("mix_block", "mix_place").columns, "mix_block", "mix_place"))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows sorted into the mixed order over all tasks, without the order columns."""
    return mixed.orderBy("mix_block", "mix_place").drop("mix_block", "mix_place")
