"""Connected components of large graphs, and account rings built on them.

Components are found by alternating two steps on the link table.  In the large-star
step every node links its greater neighbours to its least neighbour; in the small-star
step it links its smaller neighbours and itself to the least of them.  Links only move
towards the least node of their component, until each component is one star.  The
number of rounds grows with the logarithm of the number of nodes, also for long chains.
Every round is a few aggregates and joins on node keys, written to the shared checkpoint
folder, so the plan stays short and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.session import shared_dir


def coupon_links(events: DataFrame, coupon: str = "coupon") -> DataFrame:
    """Distinct ``(uid, mid)`` links of coupon claims."""
    return (events.where((F.col("evid") == F.lit(coupon)) & F.col("uid").isNotNull()
                         & F.col("mid").isNotNull())
            .select("uid", "mid").distinct())


def _links(first: str, second: str, rows: DataFrame) -> DataFrame:
    """Distinct links with the greater node in ``high`` and the smaller in ``low``."""
    return (rows.select(F.greatest(first, second).alias("high"),
                        F.least(first, second).alias("low"))
            .where("high != low").distinct())


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """``(node, component)`` of every linked node; the component is its least node.

    Links with a null end and links of a node to itself are ignored.
    """
    shared_dir(links.sparkSession)
    links = _links(first, second, links.where(F.col(first).isNotNull()
                                              & F.col(second).isNotNull()))
    state = None
    while True:
        ends = links.select(F.explode(F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
            F.struct(F.col("low").alias("node"), F.col("high").alias("other")))).alias("end")
        ).select("end.*")
        least = (ends.groupBy("node").agg(F.min("other").alias("least"))
                 .withColumn("least", F.least("node", "least")))
        large = _links("other", "least", ends.join(least, "node").where("other > node"))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        links = _links("node", "least", large.join(least, "high").select(
            F.explode(F.array("high", "low")).alias("node"), "least")).checkpoint()
        found = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
                          F.count_distinct("high")).first()
        # Links are stars once every node has one; such links no longer change.
        if found == state or found[0] == found[2] and links.join(
                links.select(F.col("high").alias("low")), "low", "left_semi").isEmpty():
            break
        state = found
    return links.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("component")),
        F.struct(F.col("low").alias("node"), F.col("low").alias("component")))).alias("of")
    ).select("of.*").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(uid, label)``: each account labelled with the least account of its ring."""
    least = links.groupBy("mid").agg(F.min("uid").alias("least"))
    found = connected_components(links.join(least, "mid"), "uid", "least")
    return (links.select("uid").distinct().join(found, F.col("uid") == F.col("node"), "left")
            .select("uid", F.coalesce("component", "uid").alias("label")))


def ring_sizes(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``(uid, ring_id, ring_accounts, ring_devices)`` for every linked account."""
    accounts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ring_accounts"))
    devices = (links.join(labels, "uid").groupBy("label")
               .agg(F.count_distinct("mid").alias("ring_devices")))
    return (labels.join(accounts, "label").join(devices, "label")
            .select("uid", F.col("label").alias("ring_id"), "ring_accounts", "ring_devices"))
