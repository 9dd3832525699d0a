"""Fleet streams against plain Python, over several batches and a stop in between."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hostgauge.operators.codecs import render_log
from hostgauge.schema import HOST_COUNTERS, METRIC_GROUPS, METRIC_MESSAGES, RAW_METRICS
from hostgauge.streaming import configured, ingest, publish, silence
from hostgauge.streaming.sinks import run_to_end
from hostgauge.streaming.sources import stream_files
from tests.test_codecs import python_decode

TEN = dt.timedelta(minutes=10)


@pytest.fixture
def feed(spark, data_root, scratch):
    """Runs a job over the first files of a stored table, stops, and runs it again with the rest."""

    def run(table, schema, start):
        rows = spark.read.schema(schema).parquet(f"{data_root}/odd/{table}.parquet")
        folder = f"{scratch}/in_{table}"
        for part in rows.randomSplit([0.4, 0.6], seed=5):
            part.repartition(2).write.mode("append").parquet(folder)
            queries = start(stream_files(spark, folder, schema, max_files_per_trigger=1))
            run_to_end(*(queries if isinstance(queries, list) else [queries]))
        return rows

    return run


def accepted(rows):
    decoded = ((r, python_decode(r.value)[1]) for r in rows.collect())
    return [(r, fields) for r, fields in decoded if fields is not None]


def as_tuple(fields):
    return tuple(float(v) if isinstance(v, int) else v for v in (fields.get(n) for n in RAW_METRICS.names))


def test_ingest_lands_every_record_once_across_a_restart(spark, scratch, feed):
    table, text = f"{scratch}/landed", f"{scratch}/text"
    rows = feed("metric_messages", METRIC_MESSAGES, lambda s: [ingest.start_ingest(s, table, f"{scratch}/c1"), ingest.start_ingest_text(s, text, f"{scratch}/c2")])
    good = accepted(rows)
    assert Counter(map(tuple, ingest.landed_samples(spark, table).select(RAW_METRICS.names).collect())) == Counter(as_tuple(f) for _, f in good)
    bad = Counter((r.partition, r.offset) for r in rows.collect()) - Counter((r.partition, r.offset) for r, _ in good)
    assert Counter((r.partition, r.offset) for r in ingest.landed_rejects(spark, table).collect()) == bad
    assert ingest.landed_lines(spark, text).count() == len(good)
    aside = [json.loads(r.value) for r in ingest.landed_lines(spark, text, rejects=True).collect()]
    assert Counter((r["partition"], r["offset"]) for r in aside) == bad


def test_ingest_decodes_once(spark, data_root):
    records = spark.read.parquet(f"{data_root}/odd/metric_messages.parquet")
    plan = ingest._decoded(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_redelivered_samples_land_once(spark, scratch, feed):
    folder = f"{scratch}/once"
    rows = feed("metric_messages", METRIC_MESSAGES, lambda s: ingest.start_ingest_once(s, folder, f"{scratch}/c"))
    values = {bytes(r.value): f for r, f in accepted(rows)}
    assert len(values) < len(accepted(rows))
    assert Counter(map(tuple, spark.read.parquet(folder).select(RAW_METRICS.names).collect())) == Counter(map(as_tuple, values.values()))


def test_publishing_loses_and_repeats_nothing_across_a_restart(spark, scratch, feed):
    rows = feed("host_counters", HOST_COUNTERS, lambda s: publish.start_publish(s, f"{scratch}/log", f"{scratch}/c", records_folder=f"{scratch}/topic"))
    blocks = Counter(line for r in render_log(rows).collect() for line in r.block.split("\n"))
    assert Counter(r.value for r in spark.read.text(f"{scratch}/log").collect()) == blocks
    records = publish.reading_records(rows).select("value")
    assert Counter(spark.read.parquet(f"{scratch}/topic").select("value").collect()) == Counter(records.collect())


def test_readings_follow_their_hosts_settings(spark, data_root, scratch, feed):
    configs = spark.read.parquet(f"{data_root}/odd/producer_configs.parquet")
    # Made-up settings: two versions at one time, every setting NULL, no groups at all.
    later = "timestamp'2026-03-03 00:00:00'"
    more = spark.sql(f"""
        SELECT * FROM VALUES (9001L, 'localhost', array(' NET ', 'gpu'), 5, 'late.log', true, '', CAST(NULL AS STRING), {later}),
        (9000L, 'localhost', array('cpu'), 5, 'lost.log', true, '', 'x', {later}),
        (9002L, CAST(NULL AS STRING), NULL, NULL, NULL, NULL, NULL, NULL, {later}) AS t""").toDF(*configs.columns)
    configs = configs.unionByName(more)
    root = f"{scratch}/configured"
    rows = feed("host_counters", HOST_COUNTERS, lambda s: configured.start_configured(s, configs, root))

    versions = defaultdict(list)
    for c in configs.collect():
        versions[c.host].append(c)
    want, lines, sent = Counter(), Counter(), Counter()
    converted = configured.configured_readings(rows, configs.limit(0)).select("host", "ts", *[m for g in METRIC_GROUPS.values() for m in g])
    for r in converted.collect():
        found = max((c for c in versions[r.host] if c.updated_at <= r.ts), key=lambda c: (c.updated_at, c.config_id), default=None)
        groups = list(METRIC_GROUPS) if found is None or found.metrics is None else [(m or "").strip().lower() for m in found.metrics]
        output = found and found.output or "stdout"
        topic = (found.kafka_topic or "system-metrics") if found and found.kafka_enabled else None
        metrics = {m: r[m] if g in groups else None for g, ms in METRIC_GROUPS.items() for m in ms}
        want[r.host, r.ts, output, topic, *metrics.values()] += 1
        sent[topic] += topic is not None
        if output != "stdout":
            lines[output] += 1 + sum(v is not None for v in metrics.values())
    assert Counter(map(tuple, configured.published_readings(spark, root).collect())) == want
    assert Counter(r.output for r in configured.log_lines(spark, root).collect()) == lines
    assert Counter(r.topic for r in configured.published_records(spark, root).collect()) == +sent


def test_silences_are_reported_and_withdrawn(spark, scratch, feed):
    root = f"{scratch}/silence"
    rows = feed("metric_messages", METRIC_MESSAGES, lambda s: silence.start_silence_watch(s, root))
    heard = defaultdict(set)
    for r, fields in accepted(rows):
        heard[fields.get("host")].add(r.timestamp)
    newest = max(t for times in heard.values() for t in times)
    want = set()
    for host, times in heard.items():
        ordered = sorted(times)
        for a, b in zip(ordered, [*ordered[1:], None]):
            if (b or newest) - a >= TEN:
                want.add((host, a, "silent", a + TEN))
                if b:
                    want.add((host, a, "returned", b))
    found = silence.standing_events(spark, root).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    changes = spark.read.parquet(f"{root}/results")
    assert changes.where("change < 0").count() > 0
    assert changes.where((F.col("batch_id") == 0) & (F.col("event") == "silent")).count() > 0
