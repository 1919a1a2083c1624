"""The command line runs a report and drains a landed stream."""

import os

from shoppulse import cli


def test_report_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "hourly")
    df = cli.run_report(spark, "dau_hourly", sf001, day="2025-03-05", keyword="ignored")
    df.write.parquet(out)
    assert spark.read.parquet(out).count() == df.count() > 0


def test_stream_job_drains_landing_folder(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    spark.read.parquet(os.path.join(sf001, "startup_logs.parquet")).coalesce(1) \
        .write.mode("overwrite").parquet(landing + "/part")
    args = cli.argparse.Namespace(job="new_devices", work_dir=str(tmp_path / "work"),
                                  landing=landing + "/part", kafka=None, topic=None,
                                  files_per_trigger=1, once=True)
    cli.start_stream(spark, args).awaitTermination()
    from shoppulse.streaming import jobs
    table = jobs.new_devices_table(spark, str(tmp_path / "work") + "/table")
    assert table.read().count() > 0


def test_compact_folds_closed_days_of_a_stream_table(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    spark.read.parquet(os.path.join(sf001, "startup_logs.parquet")).coalesce(1) \
        .write.mode("overwrite").parquet(landing + "/part")
    work = str(tmp_path / "work")
    args = cli.argparse.Namespace(job="dau", work_dir=work, landing=landing + "/part", kafka=None,
                                  topic=None, files_per_trigger=1, once=True)
    cli.start_stream(spark, args).awaitTermination()
    from shoppulse.plans.activity import dau_table
    before = sorted(map(tuple, dau_table(spark, work + "/table").read().collect()))
    days = cli.compact(spark, "dau", work)
    assert days and sorted(map(tuple, dau_table(spark, work + "/table").read().collect())) == before
