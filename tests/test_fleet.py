"""Fleet reports against plain Python: busy hosts, reruns, late loads, quantiles and logs."""

import bisect
import datetime as dt
import glob
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hostgauge.operators.codecs import decode_log, render_log
from hostgauge.operators.reconcile import unlanded_readings
from hostgauge.operators.samples import producer_samples
from hostgauge.operators.usage import hourly_usage
from hostgauge.operators.versions import as_of
from hostgauge.plans.jobs import append_trailing_summary
from hostgauge.schema import METRIC_COLUMNS, RAW_METRICS, SUMMARY
from hostgauge.sources.catalog import append_by_name, create_table, fresh_database
from hostgauge.sources.daily import load_daily_table
from hostgauge.sources.files import log_append, read_log_blocks
from hostgauge.sources.tables import read_host_counters, read_warehouse_lines
from tests.test_query_contents import  when

START = dt.datetime(2026, 3, 2)


def samples(spark, rows):
    """Sample rows from (host, time, received) with the other columns NULL."""
    named = spark.createDataFrame([(h, t.isoformat(), float(v)) for h, t, v in rows], "host string, timestamp string, net_in_total_mb double")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_METRICS.fields if f.name not in named.columns]
    return named.select("*", *missing).select(RAW_METRICS.names)


def test_traffic_of_a_busy_host_is_whole(spark):
    rng = random.Random(2)
    rows = [(None, START + dt.timedelta(seconds=rng.randrange(3 * 3600)), rng.randrange(1000)) for _ in range(4000)]
    want, before = defaultdict(float), None
    for _, t, v in sorted(rows, key=lambda r: (r[1], r[2])):
        want[t.replace(minute=0, second=0)] += 0 if before is None else v - before if v >= before else v
        before = v
    found = hourly_usage(samples(spark, rows + rows[:500])).collect()
    assert {r.hour_start: r.received_mb for r in found} == want
    assert sum(r.samples for r in found) == 4500 and {r.sent_mb for r in found} == {None}


def test_loading_lines_again_adds_nothing(spark, data_root, scratch):
    lines = read_warehouse_lines(spark, f"{data_root}/odd/raw_metrics_text.parquet")
    table, rejects = f"{scratch}/daily", f"{scratch}/rejects"
    first, second = lines.randomSplit([0.5, 0.5], seed=1)
    load_daily_table(first, table, rejects)
    load_daily_table(second, table, rejects)
    whole = Counter(load_daily_table(lines, table, rejects).collect())
    days = glob.glob(f"{table}/sample_date=*")
    assert max(whole.values()) == 1 and len(glob.glob(f"{table}/*/*.parquet")) <= 2 * len(days)
    assert whole == Counter(load_daily_table(lines, f"{scratch}/other", f"{scratch}/more").collect())
    kept = Counter(map(tuple, spark.read.parquet(rejects).select("path", "value").collect()))
    untimed = [(r.path, r.value) for r in lines.collect() if when(r.value.removesuffix("\r").split("\x01")[0]) is None]
    assert kept == Counter(untimed)


def test_versions_in_force(spark):
    rng = random.Random(8)
    moment = lambda: START + dt.timedelta(seconds=rng.randrange(7200))
    versions = [(i, rng.choice(["a", None]), moment() if i % 9 else None, f"v{i}") for i in range(60)] + [(99, "a", START, "x"), (98, "a", START, "y")]
    rows = [(i, rng.choice(["a", None, "b"]), moment() if i % 10 else None) for i in range(300)] + [(500, "a", START)]
    found = as_of(
        spark.createDataFrame(rows, "n int, host string, at timestamp"),
        spark.createDataFrame(versions, "id int, host string, since timestamp, name string"),
        "host", "at", "since", ("id",), dt.timedelta(minutes=7),
    ).collect()
    want = {n: max(((s, i, v) for i, h, s, v in versions if h == host and s and at and s <= at), default=None) for n, host, at in rows}
    assert len(found) == len(rows)
    assert {r.n: r.version and (r.version.since, r.version.id, r.version.name) for r in found} == want


def test_logs_give_the_samples_back_across_file_splits(spark, data_root, scratch):
    counters = read_host_counters(spark, f"{data_root}/odd/host_counters.parquet")
    log_append(render_log(counters).coalesce(1), scratch + "/log")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        blocks = read_log_blocks(spark, scratch + "/log")
        assert blocks.rdd.getNumPartitions() > 10
        found = Counter(map(tuple, decode_log(blocks).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = producer_samples(counters).select(F.substring("timestamp", 1, 19), *METRIC_COLUMNS)
    assert found == Counter(map(tuple, want.collect()))


def test_readings_without_a_sample_within_a_second(spark):
    rng = random.Random(4)
    second = dt.timedelta(seconds=1)
    # Made-up times in quarter seconds around a full minute, so that many pairs are exactly a second apart or in two minutes.
    moment = lambda: START + dt.timedelta(seconds=rng.randrange(220, 260) / 4)
    stored = [(rng.choice(["a", None, "b"]), moment()) for _ in range(12)]
    read = [(rng.choice(["a", None, "b", "c"]), moment()) for _ in range(150)]
    counters = spark.createDataFrame([*read, ("a", None)], "host string, ts timestamp")
    rows = samples(spark, [(h, t, 1) for h, t in stored + stored[:3]])
    untimed = samples(spark, [("c", START, 1)]).withColumn("timestamp", F.lit("oops"))
    want = Counter((h, t) for h, t in read if not any(h == host and abs(t - at) < second for host, at in stored))
    found = unlanded_readings(counters, rows.unionByName(untimed))
    assert {(r.host, r.ts): r.readings for r in found.collect()} == want and found.count() == len(want) < len(set(read))
    assert unlanded_readings(counters, rows.limit(0)).agg(F.sum("readings")).first()[0] == len(read)
    assert unlanded_readings(counters.limit(0), rows).collect() == []


def test_nothing_is_appended_without_a_time(spark):
    target = f"{fresh_database(spark)}.summaries"
    create_table(spark, target, SUMMARY)
    append_by_name(spark.createDataFrame([(START, START, 3, 1.5)], SUMMARY), target)
    before = spark.table(target).collect()
    untimed = samples(spark, [("a", START, 1)]).withColumn("timestamp", F.lit("oops"))
    for rows in (untimed, untimed.limit(0)):
        assert append_trailing_summary(rows, target).collect() == []
        assert spark.table(target).collect() == before
