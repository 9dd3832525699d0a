"""Streaming jobs equal their batch counterparts for any batching, and resume after a stop."""

from hostgauge.operators.trailing import sample_points
from hostgauge.plans.jobs import net_ratio_summary
from hostgauge.schema import RAW_METRICS, SUMMARY_COLUMNS
from hostgauge.sources.tables import read_raw_metrics
from hostgauge.streaming.sinks import run_to_end
from hostgauge.streaming.sources import stream_files
from hostgauge.streaming.trailing import TrailingRatioUpdater, latest_summaries
from tests.compare import assert_same_rows


def split_into_files(spark, data_root, folder, parts):
    """The stored samples in arrival order, split into several files."""
    raw = read_raw_metrics(spark, f"{data_root}/sf0.01/raw_metrics.parquet")
    raw.repartition(parts).write.parquet(folder)
    return raw


def run(spark, source, root, keys=(), files_per_batch=1):
    stream = stream_files(spark, source, RAW_METRICS, max_files_per_trigger=files_per_batch)
    updater = TrailingRatioUpdater(lambda df: sample_points(df, keys), root, keys)
    query = (
        stream.writeStream.foreachBatch(updater)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def test_stream_equals_batch_over_many_batches(spark, data_root, scratch):
    raw = split_into_files(spark, data_root, f"{scratch}/in", 4)
    run(spark, f"{scratch}/in", f"{scratch}/out")
    got = latest_summaries(spark, f"{scratch}/out").collect()
    assert_same_rows(got, net_ratio_summary(raw).select(*SUMMARY_COLUMNS).collect())
    assert spark.read.parquet(f"{scratch}/out/commits").count() >= 4


def test_stream_by_host_equals_batch(spark, data_root, scratch):
    raw = split_into_files(spark, data_root, f"{scratch}/in", 3)
    run(spark, f"{scratch}/in", f"{scratch}/out", keys=("host",))
    got = latest_summaries(spark, f"{scratch}/out", ("host",)).collect()
    assert_same_rows(got, net_ratio_summary(raw, keys=("host",)).collect())


def test_restart_continues_from_state(spark, data_root, scratch):
    raw = read_raw_metrics(spark, f"{data_root}/sf0.01/raw_metrics.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    folder = f"{scratch}/in"
    first.write.parquet(folder)
    run(spark, folder, f"{scratch}/out")
    after_first = latest_summaries(spark, f"{scratch}/out").collect()
    assert_same_rows(after_first, net_ratio_summary(first).select(*SUMMARY_COLUMNS).collect())
    # After the stop new files arrive; the same checkpoint and state continue.
    second.write.mode("append").parquet(folder)
    run(spark, folder, f"{scratch}/out")
    got = latest_summaries(spark, f"{scratch}/out").collect()
    assert_same_rows(got, net_ratio_summary(raw).select(*SUMMARY_COLUMNS).collect())
