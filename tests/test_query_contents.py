"""Ready-made queries against plain Python over the same rows."""

import datetime as dt
import json
import math
import re

import pytest

from hostgauge.plans import batch, streams
from hostgauge.schema import RAW_METRICS
from tests.test_codecs import python_decode, python_line

SHAPE = re.compile(r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d(:[0-5]\d(\.\d{1,6})?)?)", re.ASCII)
TEN_MINUTES = dt.timedelta(minutes=10)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def raw(spark, odd):
    return [r.asDict() for r in spark.read.parquet(f"{odd}/raw_metrics.parquet").collect()]


@pytest.fixture(scope="module")
def messages(spark, odd):
    """Every record with its decoded fields, None where it does not decode."""
    return [(r, python_decode(r.value)[1]) for r in spark.read.parquet(f"{odd}/metric_messages.parquet").collect()]


def when(text):
    found = SHAPE.fullmatch((text or "").strip(" \t\n\v\f\r"))
    try:
        return dt.datetime.fromisoformat(f"{found[1]}T{found[2]}") if found else None
    except ValueError:
        return None


def ratio(sample):
    a, b = sample.get("net_in_total_mb"), sample.get("net_out_total_mb")
    return a / b if a is not None and b else None


def summary(samples, newest=None):
    """First and last time, count and mean ratio of the ten minutes up to the newest time."""
    timed = [(when(s.get("timestamp")), ratio(s)) for s in samples]
    timed = [x for x in timed if x[0]]
    if not timed:
        return None
    newest = newest or max(t for t, _ in timed)
    window = [(t, r) for t, r in timed if newest - TEN_MINUTES < t <= newest]
    ratios = [r for _, r in window if r is not None]
    mean = math.fsum(ratios) / len(ratios) if ratios else None
    return min(t for t, _ in window), max(t for t, _ in window), len(window), mean


def same(row, want):
    *exact, mean = row
    assert tuple(exact) == want[:3]
    assert mean == want[3] or math.isclose(mean, want[3], rel_tol=1e-9)


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def as_rows(samples):
    number = {f.name for f in RAW_METRICS.fields} - {"timestamp", "host"}
    return sorted(repr(tuple(float(v) if n in number and v is not None else v for n in RAW_METRICS.names for v in [s.get(n)])) for s in samples)


def blocks(spark, odd):
    return sorted(line for r in batch.render_log(spark, odd).collect() for line in r.block.split("\n"))


def test_catalog_scan_and_preview(spark, odd, raw):
    assert rows(batch.catalog_scan(spark, odd).select(RAW_METRICS.names)) == as_rows(raw)
    shown = rows(batch.console_preview(spark, odd))
    assert len(shown) == 20 and set(shown) <= set(as_rows(raw))


def test_logs_hold_every_block(spark, odd):
    want = blocks(spark, odd)
    assert sorted(r.value for r in batch.log_append(spark, odd).collect()) == want
    assert sorted(r.value for r in streams.stream_publish_log(spark, odd).collect()) == want


def test_published_records_carry_the_samples(spark, odd, raw):
    sent = [json.loads(bytes(r.value)) for r in batch.kafka_publish(spark, odd).collect()]
    assert as_rows(sent) == as_rows(raw)
    readings = as_rows(r.asDict() for r in batch.producer_samples(spark, odd).collect())
    for query in (streams.stream_publish, streams.stream_publish_topic):
        records = query(spark, odd).collect()
        assert {(r.topic, r.key) for r in records} == {("system-metrics", None)}
        assert as_rows(json.loads(r.value) for r in records) == readings


def test_rejects_and_ingested_samples_split_the_topic(spark, odd, messages):
    rejected = sorted((r.partition, r.offset) for r, fields in messages if fields is None)
    assert sorted((r.partition, r.offset) for r in batch.message_rejects(spark, odd).collect()) == rejected
    accepted = as_rows(fields for _, fields in messages if fields is not None)
    assert rows(streams.stream_ingest(spark, odd)) == accepted
    assert rows(streams.stream_ingest_text(spark, odd).select(RAW_METRICS.names)) == accepted


def test_message_summaries(spark, odd, messages):
    samples = [fields for _, fields in messages if fields is not None]
    for query in (batch.message_trailing_ratio, streams.stream_message_trailing_ratio):
        same(query(spark, odd).first(), summary(samples))
    by_host = {host: summary(s for s in samples if s.get("host") == host) for host in {s.get("host") for s in samples}}
    found = {r[0]: r[1:] for r in batch.message_trailing_ratio_by_host(spark, odd).collect()}
    assert set(found) >= {h for h, s in by_host.items() if s}
    for host, row in found.items():
        same(row, by_host[host])


def test_earliest_samples_and_text_summaries(spark, odd, raw):
    times = sorted((when(s["timestamp"]) for s in raw), key=lambda t: (t is not None, t or dt.datetime.min))
    assert [r.timestamp for r in batch.earliest_samples(spark, odd).collect()] == times[:5]
    window = [t for t in times if t and max(times[-1:]) - TEN_MINUTES < t]
    assert [r.timestamp for r in batch.earliest_window_samples(spark, odd).collect()] == window[:20]
    stored = batch.summary_text_append(spark, odd).collect()
    assert len(stored) == 2
    for row in stored:
        same((when(row[0]), when(row[1]), *row[2:]), summary(raw))
    lines = [r.value for r in spark.read.parquet(f"{odd}/raw_metrics_text.parquet").collect()]
    names = [n for n in RAW_METRICS.names if n != "host"]
    same(batch.trailing_net_ratio_from_text(spark, odd).first(), summary(dict(zip(names, python_line(x))) for x in lines))


def test_streamed_history_has_a_summary_for_every_time(spark, odd, raw):
    found = {r.window_end_ts: r for r in streams.stream_trailing_ratio_history(spark, odd).collect()}
    assert set(found) == {when(s["timestamp"]) for s in raw} - {None}
    for newest in sorted(found)[::50]:
        same(found[newest], summary(raw, newest))
