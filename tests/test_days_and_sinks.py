"""Tables stored by day, exact history means, streaming state, and the choice of groups and sinks."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from hostgauge.operators.history import trailing_history
from hostgauge.operators.samples import time_range_filter
from hostgauge.operators.trailing import newest_time, range_summary, sample_points
from hostgauge.plans.jobs import net_ratio_summary
from hostgauge.schema import EVENT_DATE, HOST_COUNTERS, RAW_METRICS
from hostgauge.sources.tables import append_raw_metrics, read_raw_metrics
from hostgauge.streaming.publish import start_publish
from hostgauge.streaming.sinks import run_to_end
from hostgauge.streaming.sources import stream_files
from hostgauge.streaming.trailing import latest_summaries, start_trailing_ratio

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 3, 3, 12, tzinfo=UTC)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def samples(spark, rows):
    named = spark.createDataFrame(rows, "host string, timestamp string, net_in_total_mb double, net_out_total_mb double")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_METRICS.fields if f.name not in named.columns]
    return named.select("*", *missing).select(RAW_METRICS.names)


def test_a_table_stored_by_day_gives_the_same_rows_from_fewer_days(spark, data_root, scratch):
    flat = read_raw_metrics(spark, f"{data_root}/odd/raw_metrics.parquet")
    append_raw_metrics(flat, f"{scratch}/by_day")
    by_day = read_raw_metrics(spark, f"{scratch}/by_day")
    assert by_day.where(F.col(EVENT_DATE).isNull()).count() > 0
    assert sorted(map(repr, by_day.select(flat.columns).collect())) == sorted(map(repr, flat.collect()))
    assert newest_time(sample_points(by_day)) == newest_time(sample_points(flat))
    start, end = NOON - dt.timedelta(hours=13), NOON
    jobs = [
        lambda df: net_ratio_summary(df),
        lambda df: net_ratio_summary(df, anchor=NOON),
        lambda df: range_summary(sample_points(df), start, end),
        lambda df: time_range_filter(df, start, end),
    ]
    for job in jobs:
        pruned = job(by_day)
        filters = plan(pruned).split("PartitionFilters: [")[1].split("]")[0]
        assert EVENT_DATE in filters and ">=" in filters and "<=" in filters
        got, want = pruned.collect(), job(flat).collect()
        assert sorted(map(rounded, got)) == sorted(map(rounded, want))


def rounded(row):
    return repr([round(x, 9) if isinstance(x, float) else x for x in row])


def test_an_extreme_ratio_outside_the_window_leaves_the_mean_exact(spark):
    rows = [("10:00:00", 1e17), ("10:09:59", 1.0), ("10:10:01", 3.0), ("10:19:30", 2.0), ("10:19:59", 4.0), ("10:20:00", 3.0)]
    points = spark.createDataFrame([(f"2026-03-02 {t}", r) for t, r in rows], "t string, ratio double")
    times = points.withColumn("t", F.col("t").cast("timestamp"))
    by_order = trailing_history(times).orderBy("window_end_ts").collect()
    assert [r.points_count for r in by_order] == [1, 2, 2, 3, 3, 4]
    assert [r.avg_ratio_in_out for r in by_order[2:]] == [2.0, 2.0, 3.0, 3.0]


def test_state_stays_small_and_replays_and_restarts_change_nothing(spark, scratch):
    root = f"{scratch}/state"

    def run():
        stream = stream_files(spark, f"{scratch}/in", RAW_METRICS, max_files_per_trigger=1)
        run_to_end(start_trailing_ratio(stream, lambda df: sample_points(df, ["host"]), root, ["host"]))

    batches = [
        [("a", "2026-03-02T10:00:00", 2.0, 1.0), ("b", "2026-03-02T10:00:00", 8.0, 1.0)],
        [("a", "2026-03-02T10:05:00", 4.0, 1.0), ("b", "oops", 1.0, 1.0)],
        [("a", "2026-03-02T10:12:00", 6.0, 1.0), ("c", None, 1.0, 1.0)],
    ]
    for rows in batches:
        samples(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    run()
    assert len(glob.glob(f"{root}/state/*/*")) == 1 and not glob.glob(f"{root}/arrived/*/*")
    found = {r.host: (r.points_count, r.avg_ratio_in_out) for r in latest_summaries(spark, root, ["host"]).collect()}
    assert found == {"a": (2, 5.0), "b": (1, 8.0)}
    results = spark.read.parquet(f"{root}/results")
    assert results.where("host = 'b'").count() == 2
    before = results.count()
    run()
    assert spark.read.parquet(f"{root}/results").count() == before
    samples(spark, [("b", "2026-03-02T10:01:00", 2.0, 1.0)]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    run()
    found = {r.host: (r.points_count, r.avg_ratio_in_out) for r in latest_summaries(spark, root, ["host"]).collect()}
    assert found == {"a": (2, 5.0), "b": (2, 5.0)}


def test_publishing_one_group_without_a_topic_writes_two_line_blocks(spark, data_root, scratch):
    path = f"{data_root}/odd/host_counters.parquet"
    queries = start_publish(stream_files(spark, path, HOST_COUNTERS), f"{scratch}/log", f"{scratch}/c", groups=["cpu"])
    run_to_end(*queries)
    assert len(queries) == 1 and not spark.streams.active
    rows = spark.read.parquet(path).select("ts", "cpu_percent").collect()
    lines = [r.value for r in spark.read.text(f"{scratch}/log").collect()]
    assert len(lines) == len(rows) + sum(r.cpu_percent is not None for r in rows)
    assert all(x.startswith(("[", "  cpu_load_percent = ")) for x in lines)
