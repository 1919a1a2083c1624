"""Command line: run a report once, or start a streaming job.

    python -m shoppulse reports
    python -m shoppulse report dau_hourly --base-dir /data/shop --day 2025-03-05 --show 24
    python -m shoppulse report coupon_alerts --base-dir /data/shop --out /data/out/alerts
    python -m shoppulse stream dau --landing /data/landing/startups --work-dir /data/shop/dau
    python -m shoppulse stream dau --kafka broker:9092 --topic startup --work-dir /data/shop/dau
    python -m shoppulse compact dau --work-dir /data/shop/dau --through-day 2025-03-04

Streams read landed Parquet files (``--landing``) or a Kafka topic (``--kafka`` and
``--topic``) and keep their tables and checkpoint under ``--work-dir``.
"""

from __future__ import annotations

import argparse
import inspect

from shoppulse.plans import activity, alerts, changes, logs, orders, reports, sales
from shoppulse.session import build_session

REPORTS = {
    "startup_date_hour": activity.startup_date_hour,
    "dau_first_startup": activity.dau_first_startup,
    "dau_total": activity.dau_total,
    "dau_hourly": activity.dau_hourly,
    "dau_daily_series": activity.dau_daily_series,
    "dau_dedup_counts": activity.dau_dedup_counts,
    "dau_by_channel_version": activity.dau_by_channel_version,
    "new_devices": activity.new_devices,
    "approx_dau_range": activity.approx_dau_range,
    "dau_backfill": activity.dau_backfill,
    "device_window_profile": alerts.device_window_profile,
    "alert_flag": alerts.alert_flag,
    "coupon_alerts": alerts.coupon_alerts,
    "alert_per_minute": alerts.alert_per_minute,
    "device_account_components": alerts.device_account_components,
    "hot_device_report": alerts.hot_device_report,
    "cdc_scan": changes.cdc_scan,
    "cdc_after_image": changes.cdc_after_image,
    "order_state_merge": orders.order_state_merge,
    "order_status_daily": orders.order_status_daily,
    "parse_order": orders.parse_order,
    "first_order_flag": orders.first_order_flag,
    "order_amount_total": orders.order_amount_total,
    "order_amount_hourly": orders.order_amount_hourly,
    "log_intake": logs.log_intake,
    "log_archive": logs.log_archive,
    "topic_sink": logs.topic_sink,
    "hourly_map": reports.hourly_map,
    "hourly_dense": reports.hourly_dense,
    "realtime_total": reports.realtime_total,
    "dau_today_yesterday": reports.dau_today_yesterday,
    "order_today_yesterday": reports.order_today_yesterday,
    "sale_detail": sales.sale_detail,
    "sale_search": sales.sale_search,
    "sale_page": sales.sale_page,
    "sale_age_share": sales.sale_age_share,
    "sale_gender_share": sales.sale_gender_share,
    "sales_by_province": sales.sales_by_province,
    "sale_user_sku_daily": sales.sale_user_sku_daily,
}

STREAMS = ("dau", "new_devices", "orders", "order_totals", "alerts", "logs", "cdc")
COMPACTABLE = ("dau", "orders", "alerts")


def compact(spark, table: str, work_dir: str, through_day: str | None = None) -> list[str]:
    """Fold the closed days of a streaming job's keyed table; returns the days folded."""
    from shoppulse.plans.maintenance import compact_closed_days
    from shoppulse.streaming import jobs
    work = work_dir.rstrip("/")
    keyed = {"dau": lambda: activity.dau_table(spark, f"{work}/table"),
             "orders": lambda: orders.order_table(spark, f"{work}/table"),
             "alerts": lambda: jobs.alert_store(spark, f"{work}/alerts")}[table]()
    return compact_closed_days(keyed, through_day)


def run_report(spark, name: str, base_dir: str, **params):
    """The DataFrame of one report; parameters it does not take are ignored."""
    fn = REPORTS[name]
    accepted = inspect.signature(fn).parameters
    return fn(spark, base_dir, **{k: v for k, v in params.items() if v is not None and k in accepted})


def _source(spark, args, kind: str):
    from shoppulse.sources import tables, topics
    if args.kafka:
        records = topics.read_topic_records(spark, args.topic, args.kafka)
        if kind == "startups":
            return topics.decode_startup_records(records)
        if kind == "events":
            return topics.decode_event_records(records)
        raise SystemExit(f"{kind} streams read landed files; give --landing")
    schema = spark.read.parquet(args.landing).schema
    return tables.read_landing_stream(spark, args.landing, schema,
                                      max_files_per_trigger=args.files_per_trigger)


def start_stream(spark, args):
    """Start one streaming job; returns the running query."""
    from shoppulse.streaming import jobs
    work = args.work_dir.rstrip("/")
    checkpoint = f"{work}/checkpoint"
    trigger = {"availableNow": True} if args.once else None
    if args.job == "dau":
        writer = jobs.dau_writer(activity.dau_table(spark, f"{work}/table"))
        return jobs.start(_source(spark, args, "startups"), writer, checkpoint, trigger=trigger)
    if args.job == "new_devices":
        writer = jobs.new_devices_writer(jobs.new_devices_table(spark, f"{work}/table"))
        return jobs.start(_source(spark, args, "startups"), writer, checkpoint, trigger=trigger)
    if args.job == "alerts":
        writer = jobs.alerts_writer(jobs.event_store(spark, f"{work}/events"),
                                    jobs.alert_store(spark, f"{work}/alerts"))
        return jobs.start(_source(spark, args, "events"), writer, checkpoint, trigger=trigger)
    if args.job == "orders":
        writer = jobs.orders_writer(orders.order_table(spark, f"{work}/table"), f"{work}/rejects")
        return jobs.start(_source(spark, args, "changes"), writer, checkpoint,
                          trigger=trigger)
    if args.job == "order_totals":
        writer = jobs.order_totals_writer(orders.order_table(spark, f"{work}/orders"),
                                          jobs.order_totals_table(spark, f"{work}/totals"))
        return jobs.start(_source(spark, args, "changes"), writer, checkpoint,
                          trigger=trigger)
    if args.job == "logs":
        writer = jobs.logs_writer(f"{work}/archive", f"{work}/topics", f"{work}/rejects",
                                  f"{work}/routed")
        return jobs.start(_source(spark, args, "lines"), writer, checkpoint, trigger=trigger)
    writer = jobs.cdc_writer(f"{work}/topic=new_order")
    return jobs.start(_source(spark, args, "changes"), writer, checkpoint,
                      trigger=trigger)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoppulse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("reports", help="list the reports")
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--base-dir", required=True)
    rep.add_argument("--day")
    rep.add_argument("--keyword")
    rep.add_argument("--out", help="write the result as Parquet here")
    rep.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    st = sub.add_parser("stream", help="start a streaming job")
    st.add_argument("job", choices=STREAMS)
    st.add_argument("--work-dir", required=True)
    st.add_argument("--landing")
    st.add_argument("--kafka")
    st.add_argument("--topic")
    st.add_argument("--files-per-trigger", type=int, default=1)
    st.add_argument("--once", action="store_true", help="drain what is there, then stop")
    co = sub.add_parser("compact", help="fold closed days of a streaming job's keyed table")
    co.add_argument("table", choices=COMPACTABLE)
    co.add_argument("--work-dir", required=True)
    co.add_argument("--through-day", help="last day to fold (default: all but the newest)")
    args = parser.parse_args(argv)

    if args.command == "reports":
        print("\n".join(sorted(REPORTS)))
        return
    spark = build_session("shoppulse")
    if args.command == "report":
        df = run_report(spark, args.name, args.base_dir, day=args.day, keyword=args.keyword)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return
    if args.command == "compact":
        print("\n".join(compact(spark, args.table, args.work_dir, args.through_day)))
        return
    if not (args.landing or (args.kafka and args.topic)):
        parser.error("give --landing, or --kafka and --topic")
    start_stream(spark, args).awaitTermination()
