"""Reports that follow accounts and devices over time: channels, funnel, retention, visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse import config
from shoppulse.functions.time import ms_timestamp, utc_date
from shoppulse.operators import activity as A
from shoppulse.operators import orders as O
from shoppulse.operators.as_of import latest_before
from shoppulse.plans.orders import feed
from shoppulse.sources.tables import read_table


def channel_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per day and the install channel that the buyer last used before.

    A channel counts from a startup on, however long ago; orders of buyers without one have
    a null channel.
    """
    startups = read_table(spark, base_dir, "startup_logs", ["topic_offset", "uid", "ch", "ts"]).where(
        F.col("ch").isNotNull() & (F.col("uid") != ""))
    orders = O.timed_orders(feed(spark, base_dir)).withColumnRenamed("user_id", "uid")
    credited = latest_before(orders, startups, "uid", ["ch"], "topic_offset")
    return credited.groupBy("create_date", "ch").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast("decimal(38,2)").alias("order_amount"))


def shop_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many accounts open the app, then click an item, fill the cart and order, per day.

    The earliest row that passes a step leaves most room for the next, so each step keeps one
    time per account and day.
    """
    events = read_table(spark, base_dir, "event_logs", ["uid", "evid", "ts"])
    steps = [
        ("opened", read_table(spark, base_dir, "startup_logs", ["uid", "ts"])),
        ("clicked", events.where(F.col("evid") == config.CLICK_ACTION)),
        ("carted", events.where(F.col("evid") == config.CART_ACTION)),
        ("ordered", O.timed_orders(feed(spark, base_dir)).withColumnRenamed("user_id", "uid")),
    ]
    reached = None
    for name, rows in steps:
        rows = rows.where((F.col("uid") != "") & F.col("ts").isNotNull()).select(
            utc_date("ts").alias("log_date"), "uid", "ts")
        if reached is None:
            reached = rows.groupBy("log_date", "uid").agg(F.min("ts").alias(name))
        else:
            passed = (rows.join(reached.select("log_date", "uid", F.col(before).alias("since")),
                                ["log_date", "uid"])
                      .where("ts >= since").groupBy("log_date", "uid").agg(F.min("ts").alias(name)))
            reached = reached.join(passed, ["log_date", "uid"], "left")
        before = name
    return reached.groupBy("log_date").agg(*[F.count(name).alias(name) for name, _ in steps])


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each day's new devices come back after each number of days."""
    startups = read_table(spark, base_dir, "startup_logs", ["mid", "ts"])
    days = A.valid_startups(startups).groupBy("mid").agg(F.collect_set(utc_date("ts")).alias("days"))
    first = F.array_min("days")
    back = days.select(first.alias("first_date"), F.explode("days").alias("day")).groupBy(
        "first_date", F.datediff("day", "first_date").alias("days_after")).agg(
            F.count(F.lit(1)).alias("devices"))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("devices"))).over(
        Window.partitionBy("first_date"))
    return back.withColumn("share", F.col("devices") / cohort)


def app_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """App use cut into visits, each from one launch on a device to the next."""
    visits = A.valid_startups(read_table(spark, base_dir, "startup_logs", ["topic_offset", "mid", "ts"])
                              ).distinct().select(F.col("topic_offset").alias("visit_id"), "mid", "ts")
    events = A.valid_startups(read_table(spark, base_dir, "event_logs", [
        "topic_offset", "mid", "ts", "evid", "pgid", "itemid"])).dropDuplicates(["topic_offset"])
    of_visit = latest_before(events, visits, "mid", ["visit_id"], "visit_id").where(
        "visit_id is not null")
    measured = of_visit.groupBy("visit_id").agg(
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("pgid").alias("page_count"),
        F.count_distinct(F.when(F.col("evid") == config.CLICK_ACTION, F.col("itemid")))
        .alias("clicked_items"))
    return visits.join(measured, "visit_id", "left").select(
        "visit_id", "mid", ms_timestamp("ts").alias("started_at"),
        ms_timestamp(F.coalesce("last_ts", "ts")).alias("ended_at"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name)
          for name in ("event_count", "page_count", "clicked_items")])
