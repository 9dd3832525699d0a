"""Streams over split tables, late samples, table appends and session time zones."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from hostgauge.functions import parse_sample_time
from hostgauge.operators.trailing import sample_points, trailing_summary
from hostgauge.schema import RAW_METRICS
from hostgauge.sources.catalog import append_by_name, create_table, fresh_database
from hostgauge.streaming.sinks import run_to_end
from hostgauge.streaming.sources import stream_files
from hostgauge.streaming.trailing import CommittedBatches, start_trailing_ratio


def samples(spark, rows):
    named = spark.createDataFrame(rows, "timestamp string, net_in_total_mb double, net_out_total_mb double")
    return named.select(*[F.col(f.name) if f.name in named.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_METRICS.fields])


def test_stream_reads_one_file_and_a_folder_of_parts_alike(spark, scratch, data_root):
    whole = f"{data_root}/sf0.001/raw_metrics.parquet"
    rows = spark.read.parquet(whole)
    rows.repartition(3).write.parquet(f"{scratch}/raw_metrics.parquet")
    for i, path in enumerate((whole, f"{scratch}/raw_metrics.parquet")):
        stream = stream_files(spark, path, RAW_METRICS)
        out = f"{scratch}/out{i}"
        run_to_end(stream.writeStream.format("parquet").option("checkpointLocation", f"{out}-c").trigger(availableNow=True).start(out))
        assert spark.read.parquet(out).count() == rows.count()


def test_late_sample_gets_its_full_window(spark, scratch):
    batches = [
        [("2026-03-02T09:55:00", 2.0, 1.0), ("2026-03-02T12:00:00", 8.0, 1.0)],
        [("2026-03-02T10:00:00", 4.0, 1.0)],
        [("2026-03-03T12:00:00", 1.0, 1.0)],
        [("2026-03-02T10:03:00", 6.0, 1.0)],
    ]
    for rows in batches:
        samples(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_to_end(start_trailing_ratio(stream_files(spark, f"{scratch}/in", RAW_METRICS), sample_points, f"{scratch}/state", history=True))
    found = {r.batch_id: r for r in CommittedBatches(f"{scratch}/state").results(spark).collect()}
    assert [(found[i].points_count, found[i].avg_ratio_in_out) for i in (1, 2, 3)] == [(2, 3.0), (1, 1.0), (3, 4.0)]


def test_history_keeps_one_version_of_each_day(spark, scratch):
    """However many batches came before, a batch finds one folder for each day it touches."""
    root = f"{scratch}/state"
    for i in range(6):
        day = 2 if i % 3 else 3
        samples(spark, [(f"2026-03-0{day}T10:{i:02d}:00", float(i), 1.0)]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = stream_files(spark, f"{scratch}/in", RAW_METRICS, max_files_per_trigger=1)
    run_to_end(start_trailing_ratio(stream, sample_points, root, history=True))
    assert {p.split("/")[-2]: 1 for p in glob.glob(f"{root}/sums/day=*/batch_id=*")} == {"day=2026-03-02": 1, "day=2026-03-03": 1}
    assert len(glob.glob(f"{root}/sums/day=*/batch_id=*")) == 2 and not glob.glob(f"{root}/arrived/*/*")
    last = CommittedBatches(root).results(spark).where("window_end_ts = timestamp'2026-03-03 10:03:00'").first()
    arrived_before = CommittedBatches(root).results(spark).where(f"batch_id < {last.batch_id} AND window_end_ts >= timestamp'2026-03-03 10:00:00'").count()
    assert last.points_count == arrived_before + 1


def test_append_matches_columns_by_name_in_any_format(spark):
    database = fresh_database(spark)
    rows = spark.createDataFrame([("x", 1)], "name string, n int")
    for fmt in ("parquet", "orc"):
        table = create_table(spark, f"{database}.t_{fmt}", rows.select("n", "name").schema, fmt)
        append_by_name(rows, table)
        append_by_name(rows, table)
        assert [tuple(r) for r in spark.table(table).collect()] == [(1, "x")] * 2


def test_times_do_not_depend_on_the_session_zone(spark):
    text = spark.createDataFrame([("2026-11-01T06:30:00",), (" 2026-03-08 07:30 ",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = [r[0] for r in text.select(F.unix_seconds(parse_sample_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    utc = dt.timezone.utc
    assert found == [dt.datetime(2026, 11, 1, 6, 30, tzinfo=utc).timestamp(), dt.datetime(2026, 3, 8, 7, 30, tzinfo=utc).timestamp()]


def test_a_hot_host_gives_the_same_summary_without_broadcasts(spark):
    rows = [("h" if i % 10 else f"h{i}", f"2026-03-02T10:{i % 60:02d}:00", float(i % 7 + 1)) for i in range(3000)]
    points = sample_points(
        spark.createDataFrame(rows, "host string, timestamp string, net_in_total_mb double").withColumn("net_out_total_mb", F.lit(1.0)), ["host"]
    )
    expected = sorted(trailing_summary(points, ["host"]).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert sorted(trailing_summary(points, ["host"]).collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
