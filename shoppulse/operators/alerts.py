"""Coupon-abuse alerts over sliding event-time windows.

Rule: in a 300 s window sliding by 5 s (epoch-aligned, ``[start, end)``), a
device is flagged when its ``coupon`` events come from at least three distinct
accounts and none of its events, by any account, is ``clickItem``.  Action
names are matched exactly.

A sliding window puts every event in 60 windows, so rows are never multiplied by
windows before a shuffle.  Time is cut into spans as long as a window.  A window
that starts in a span ends before the next span does, so each event is dealt to
its own span and the one before.  One shuffle brings together what a device did
there, and each of the span's windows is then cut out of these records.

Groups are keyed by ``(mid, span)``, never by ``mid`` alone, so a hot device
spreads over as many groups as it has spans, each hardly larger than the action
trail of one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse import config
from shoppulse.functions.time import MINUTE_MS, day_range_ms, utc_date


def valid_events(events: DataFrame) -> DataFrame:
    """Events with a device and a time."""
    return events.where(F.col("mid").isNotNull() & F.col("ts").isNotNull())


def _windows(ts: Column, size_ms: int, slide_ms: int) -> Column:
    """Start of every epoch-aligned window ``[s, s + size)`` holding ``ts``."""
    last = F.floor(ts / F.lit(slide_ms)) * F.lit(slide_ms)
    first = last - F.lit(size_ms - slide_ms)
    return F.sequence(first, last, F.lit(slide_ms).cast("long"))


def expand_windows(events: DataFrame, size_ms: int = config.ALERT_WINDOW_MS,
                   slide_ms: int = config.ALERT_SLIDE_MS) -> DataFrame:
    """One row per (event, window holding it), with ``window_start_ms``."""
    return events.withColumn(
        "window_start_ms", F.explode(_windows(F.col("ts").cast("long"), size_ms, slide_ms)))


def profile(windowed: DataFrame, size_ms: int = config.ALERT_WINDOW_MS,
            coupon: str = config.COUPON_ACTION, click: str = config.CLICK_ACTION,
            with_trail: bool = True) -> DataFrame:
    """Aggregate each ``(mid, window)``: coupon accounts and items, trail, click.

    ``events`` is every non-null action ordered by ``(ts, evid)``.  The trail is
    collected as a set of ``(ts, evid, topic_offset)``, so a record replayed
    under the same offset counts once while re-sent copies with their own
    offset are kept -- without a separate de-duplication shuffle.
    """
    is_coupon = F.col("evid") == F.lit(coupon)
    aggs = [
        F.sort_array(F.collect_set(F.when(is_coupon, F.col("uid")))).alias("uids"),
        F.sort_array(F.collect_set(F.when(is_coupon, F.col("itemid")))).alias("item_ids"),
        F.coalesce(F.bool_or(F.col("evid") == F.lit(click)), F.lit(False)).alias("has_click"),
    ]
    if with_trail:
        trail = F.collect_set(F.when(F.col("evid").isNotNull(),
                                     F.struct("ts", "evid", "topic_offset")))
        aggs.append(F.transform(F.sort_array(trail), lambda e: e["evid"]).alias("events"))
    grouped = windowed.groupBy("mid", "window_start_ms").agg(*aggs)
    return grouped.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))


def flag(profiled: DataFrame, min_accounts: int = config.ALERT_MIN_ACCOUNTS) -> Column:
    """The rule on a profiled window."""
    return (F.size("uids") >= F.lit(min_accounts)) & ~F.col("has_click")


def _in_window(size_ms: int, start: Column | None = None):
    """Whether a record lies in the window from ``start``, by default ``window_start_ms``."""
    start = F.col("window_start_ms") if start is None else start
    return lambda r: (r["ts"] >= start) & (r["ts"] < start + F.lit(size_ms))


def deal_spans(events: DataFrame, size_ms: int) -> DataFrame:
    """``events`` once for each ``span`` in which windows that hold them start."""
    span = F.floor(F.col("ts") / F.lit(size_ms))
    return events.withColumn("span", F.explode(F.array(span - 1, span)))


def _span_starts(size_ms: int, slide_ms: int) -> Column:
    """Start of every epoch-aligned window that begins in ``span``."""
    first = F.ceil(F.col("span") * F.lit(size_ms) / F.lit(slide_ms)) * F.lit(slide_ms)
    last = F.floor(((F.col("span") + 1) * F.lit(size_ms) - 1) / F.lit(slide_ms)) * F.lit(slide_ms)
    return F.sequence(first, last, F.lit(slide_ms).cast("long"))


def span_records(dealt: DataFrame) -> DataFrame:
    """Per ``(mid, span)`` all ``records`` and the ``coupons`` among them, by time.

    Both are sets, so a record replayed under the same offset counts once while
    re-sent copies with their own offset are kept.
    """
    is_coupon = F.col("evid") == F.lit(config.COUPON_ACTION)
    return dealt.groupBy("mid", "span").agg(
        F.sort_array(F.collect_set(F.struct("ts", "evid", "topic_offset"))).alias("records"),
        F.sort_array(F.collect_set(F.when(is_coupon, F.struct("ts", "uid", "itemid"))))
        .alias("coupons"))


def _accounts(coupons: Column) -> Column:
    """Distinct accounts of some coupon records."""
    return F.array_distinct(F.filter(F.transform(coupons, lambda c: c["uid"]),
                                     lambda uid: uid.isNotNull()))


def _window_profiles(windows: DataFrame, size_ms: int) -> DataFrame:
    """The columns of ``profile`` for rows of a span's records and one ``window_start_ms``."""
    inside = _in_window(size_ms)
    held = windows.select("mid", "window_start_ms", F.filter("records", inside).alias("records"),
                          F.filter("coupons", inside).alias("coupons"))
    items = F.filter(F.transform("coupons", lambda c: c["itemid"]), lambda item: item.isNotNull())
    actions = F.transform("records", lambda r: r["evid"])
    return held.select(
        "mid", "window_start_ms", F.sort_array(_accounts(F.col("coupons"))).alias("uids"),
        F.sort_array(F.array_distinct(items)).alias("item_ids"),
        F.coalesce(F.array_contains(F.filter(actions, lambda a: a.isNotNull()),
                                    F.lit(config.CLICK_ACTION)), F.lit(False)).alias("has_click"),
        F.filter(actions, lambda a: a.isNotNull()).alias("events"),
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"))


def day_profiles(events: DataFrame, day: str, size_ms: int = config.ALERT_WINDOW_MS,
                 slide_ms: int = config.ALERT_SLIDE_MS) -> DataFrame:
    """Every ``(mid, window)`` with an event whose window end falls on ``day``.

    Only events from ``size_ms`` before the day to its end are read (a pushed
    range filter on ``ts``).
    """
    start, end = day_range_ms(day, before_ms=size_ms)
    rows = valid_events(events).where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    spans = span_records(deal_spans(rows, size_ms).repartition("mid", "span"))
    windows = spans.withColumn("window_start_ms", F.explode(_span_starts(size_ms, slide_ms)))
    return _window_profiles(
        windows.where(F.col("window_start_ms").between(start, end - size_ms - 1)
                      & F.exists("records", _in_window(size_ms))), size_ms)


def day_flags(events: DataFrame, day: str, size_ms: int = config.ALERT_WINDOW_MS,
              slide_ms: int = config.ALERT_SLIDE_MS,
              min_accounts: int = config.ALERT_MIN_ACCOUNTS) -> DataFrame:
    """``(mid, window_end_ms, coupon_accounts, flag)`` for the day's windows."""
    profiled = day_profiles(events, day, size_ms, slide_ms)
    return profiled.select(
        "mid", "window_end_ms", F.size("uids").cast("long").alias("coupon_accounts"),
        flag(profiled, min_accounts).alias("flag"))


def flagged_windows(events: DataFrame, size_ms: int = config.ALERT_WINDOW_MS,
                    slide_ms: int = config.ALERT_SLIDE_MS,
                    min_accounts: int = config.ALERT_MIN_ACCOUNTS,
                    spans: DataFrame | None = None, last_of_minute: bool = False) -> DataFrame:
    """Every flagged ``(mid, window)`` over the whole history.

    Columns: ``mid, ts`` (window end, epoch ms), ``uids, item_ids, events``.
    With ``spans``, only windows that start in these ``(mid, span)``.  With
    ``last_of_minute``, only the last flagged window of those that end in the
    same clock minute and start in the same span.
    """
    rows = valid_events(events).select("mid", "uid", "evid", "itemid", "ts", "topic_offset")
    dealt = deal_spans(rows, size_ms).repartition("mid", "span")
    if spans is not None:
        dealt = dealt.join(spans, ["mid", "span"], "left_semi")

    def is_flagged(start: Column) -> Column:
        inside = _in_window(size_ms, start)
        return ((F.size(_accounts(F.filter("coupons", inside))) >= F.lit(min_accounts))
                & ~F.exists("records", lambda r: r["evid"].eqNullSafe(config.CLICK_ACTION) & inside(r)))

    def is_last(start: Column, i: Column) -> Column:
        minute = F.floor((start + F.lit(size_ms)) / F.lit(MINUTE_MS))
        after = F.floor((F.get("starts", i + 1) + F.lit(size_ms)) / F.lit(MINUTE_MS))
        return after.isNull() | (after != minute)

    found = (span_records(dealt).where(F.size(_accounts(F.col("coupons"))) >= F.lit(min_accounts))
             .withColumn("starts", F.filter(_span_starts(size_ms, slide_ms), is_flagged)))
    if last_of_minute:
        found = found.withColumn("starts", F.filter("starts", is_last))
    # An outer explode lets no filter on ``starts`` work them out a second time.
    windows = (found.withColumn("window_start_ms", F.explode_outer("starts"))
               .where(F.col("window_start_ms").isNotNull()))
    return (_window_profiles(windows, size_ms)
            .select("mid", F.col("window_end_ms").alias("ts"), "uids", "item_ids", "events"))


def per_minute(flagged: DataFrame) -> DataFrame:
    """At most one alert per device and clock minute: the latest window wins.

    ``alert_id`` is ``mid + '_' + epoch minute`` of the window end.
    """
    minute = F.floor(F.col("ts") / F.lit(MINUTE_MS))
    winner = F.max_by(F.struct("ts", "uids", "item_ids", "events"), F.col("ts"))
    return (flagged.groupBy("mid", minute.alias("minute")).agg(winner.alias("w"))
            .select(F.concat_ws("_", F.col("mid"), F.col("minute").cast("string")).alias("alert_id"),
                    utc_date("w.ts").alias("alert_date"), "mid",
                    "w.uids", "w.item_ids", "w.events", "w.ts"))


def cancellations(events: DataFrame, size_ms: int = config.ALERT_WINDOW_MS,
                  slide_ms: int = config.ALERT_SLIDE_MS,
                  min_accounts: int = config.ALERT_MIN_ACCOUNTS) -> DataFrame:
    """Alerts that stopped being live, with the arrivals that raised and withdrew them.

    ``events`` also hold ``arrived_ms``.  In the order of arrival a window is live from the
    coupon of its last missing account until its first click, so two look-ups give that
    stretch without replaying the events.  An alert is live while any of its windows is: the
    stretches of its windows are joined where they overlap, and each end is a withdrawal.
    """
    is_coupon = (F.col("evid") == F.lit(config.COUPON_ACTION)) & F.col("uid").isNotNull()
    is_click = F.col("evid") == F.lit(config.CLICK_ACTION)
    rows = (valid_events(events).where((is_coupon | is_click) & F.col("arrived_ms").isNotNull())
            .select("mid", "ts", F.when(is_coupon, F.col("uid")).alias("uid"), is_click.alias("click"),
                    F.struct("arrived_ms", "topic_offset").alias("at")))
    # Sorted by arrival, so the first record of an account is its first coupon.
    coupon = F.when(~F.col("click"), F.struct("at", "ts", "uid"))
    spans = (deal_spans(rows, size_ms).repartition("mid", "span").groupBy("mid", "span")
             .agg(F.sort_array(F.collect_set(coupon)).alias("coupons"),
                  F.sort_array(F.collect_set(F.when(F.col("click"), F.struct("at", "ts"))))
                  .alias("clicks"))
             .where(F.size(_accounts(F.col("coupons"))) >= F.lit(min_accounts)))
    inside = _in_window(size_ms)
    last_missing = F.get(_accounts(F.col("coupons")), F.lit(min_accounts - 1))
    place = F.array_position(F.transform("coupons", lambda c: c["uid"]), last_missing)
    live = (spans.withColumn("window_start_ms", F.explode(_span_starts(size_ms, slide_ms)))
            .select("mid", "window_start_ms", F.filter("coupons", inside).alias("coupons"),
                    F.get(F.filter("clicks", inside), F.lit(0))["at"].alias("until"))
            .select("mid", "window_start_ms", "until",
                    F.get("coupons", (place - 1).cast("int"))["at"].alias("since"))
            .where(F.col("since").isNotNull()
                   & (F.col("until").isNull() | (F.col("since") < F.col("until"))))
            .withColumn("minute", F.floor((F.col("window_start_ms") + size_ms) / F.lit(MINUTE_MS))))

    # A window without a click never ends, which is later than any arrival.
    never = F.struct(F.lit(2**63 - 1).alias("arrived_ms"), F.lit(0).cast("long").alias("topic_offset"))
    by_alert = Window.partitionBy("mid", "minute").orderBy("since", "until")
    before = by_alert.rowsBetween(Window.unboundedPreceding, -1)
    stretches = (live.withColumn("until", F.coalesce("until", never))
                 .withColumn("reached", F.max("until").over(before))
                 .withColumn("starts", (F.col("reached").isNull() | (F.col("since") > F.col("reached")))
                             .cast("int"))
                 .withColumn("stretch", F.sum("starts").over(by_alert)))
    return (stretches.groupBy("mid", "minute", "stretch")
            .agg(F.min("since").alias("since"), F.max("until").alias("until"))
            .where(F.col("until") < never)
            .select(F.concat_ws("_", "mid", F.col("minute").cast("string")).alias("alert_id"), "mid",
                    F.timestamp_millis("since.arrived_ms").alias("raised_at"),
                    F.timestamp_millis("until.arrived_ms").alias("withdrawn_at"),
                    F.col("until.topic_offset").alias("withdrawn_by")))
