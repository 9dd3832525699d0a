"""Record, log and warehouse-line codecs against brute-force Python versions."""

import json
import math
import re

from hostgauge.operators.codecs import decode_delimited, decode_json, encode_json, log_block
from hostgauge.schema import METRIC_COLUMNS, RAW_METRICS, WAREHOUSE_FIELDS
from hostgauge.sources.files import read_lines, warehouse_text_append
from hostgauge.sources.tables import read_metric_messages, read_raw_metrics, read_warehouse_lines


def python_decode(value):
    """One record decoded the slow way: (accepted, fields) or (False, None)."""
    if value is None:
        return False, None
    raw = bytes(value)
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    try:
        obj = json.loads(text)
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    for f in ("timestamp", "host"):
        if f in obj and obj[f] is not None and not isinstance(obj[f], str):
            return False, None
    for f in METRIC_COLUMNS:
        v = obj.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return False, None
    return True, obj


def test_decode_matches_python(spark, data_root):
    messages = read_metric_messages(spark, f"{data_root}/odd/metric_messages.parquet")
    got = {(r.partition, r.offset): r for r in decode_json(messages).collect()}
    raw = {(r.partition, r.offset): r.value for r in messages.collect()}
    assert len(got) == len(raw)
    rejected = 0
    for key, value in raw.items():
        ok, obj = python_decode(value)
        row = got[key]
        assert row.rejected == (not ok), (key, value)
        if ok:
            assert row.timestamp == obj.get("timestamp") and row.host == obj.get("host")
            for f in METRIC_COLUMNS:
                want = obj.get(f)
                assert (row[f] is None) if want is None else row[f] == float(want)
        else:
            rejected += 1
            want = None if value is None else bytes(value).decode("utf-8", errors="replace")
            assert row.corrupt_record == want
    assert rejected > 0


def test_decode_takes_exactly_one_object(spark):
    # Invented records: odd but valid ones, and ones that try to close the text around them.
    values = [
        '{"timestamp":"x","host":null,"cpu_load_percent":3}',
        ' {"note":1,"note":{"a":[1,2],"a":2},"ram_used_gb":1.5e1} ',
        '{"net_in_total_mb":123456789012345678901234567890}',
        "{}",
        '{"timestamp":"x"},0] junk',
        '{"timestamp":"x"},"r":{"host":"y"}',
        '{"timestamp":"x"}} junk',
        '{"timestamp":"x"}]',
        '{"timestamp":"x"} {"timestamp":"y"}',
        '{"timestamp":"x"},{"timestamp":"y"}',
        '{"timestamp":"x"',
        '{"timestamp":5}',
        '{"host":{"a":1}}',
        '{"host":true}',
        '{"cpu_load_percent":"3"}',
        '{"cpu_load_percent":""}',
        '{"cpu_load_percent":true}',
        '{"cpu_load_percent":[1]}',
        "[]",
        '[{"timestamp":"x"}]',
        "null",
        '"text"',
        "7",
        "",
        " ",
        None,
    ]
    rows = [(0, i, None if v is None else v.encode()) for i, v in enumerate(values)]
    rows.append((0, len(rows), b'{"host":"\xff"}'))
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary")
    found = decode_json(messages).orderBy("offset").collect()
    assert len(found) == len(rows)
    for (_, i, value), row in zip(rows, found):
        ok, obj = python_decode(value)
        assert row.rejected == (not ok), value
        for name in RAW_METRICS.names:
            want = obj.get(name) if ok else None
            assert row[name] == (float(want) if isinstance(want, int) else want), (value, name)


def test_encode_round_trips(spark, data_root):
    raw = read_raw_metrics(spark, f"{data_root}/odd/raw_metrics.parquet")
    rows = raw.collect()
    encoded = [r.value for r in encode_json(raw, ["cpu", "net"]).collect()]
    assert len(encoded) == len(rows)
    for r, text in zip(rows, encoded):
        obj = json.loads(text)
        want = {k: r[k] for k in ("timestamp", "host", "cpu_load_percent", "net_in_total_mb", "net_out_total_mb")}
        assert obj == {k: v for k, v in want.items() if v is not None}
        assert list(obj)[: 1] == (["timestamp"] if r.timestamp is not None else list(obj)[:1])


NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def python_line(line):
    line = line[:-1] if line.endswith("\r") else line
    parts = line.split("\x01")
    out = []
    for i, name in enumerate(WAREHOUSE_FIELDS):
        f = parts[i] if i < len(parts) else None
        f = None if f == r"\N" else f
        if name != "timestamp":
            f = float(f) if f is not None and NUMBER.match(f) else None
        out.append(f)
    return out


def test_warehouse_lines_match_python(spark, data_root):
    lines = read_warehouse_lines(spark, f"{data_root}/odd/raw_metrics_text.parquet").select("value")
    got = [list(r) for r in decode_delimited(lines).collect()]
    want = [python_line(r.value) for r in lines.collect()]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b))


def test_warehouse_append_round_trips_and_only_adds_files(spark, data_root, scratch):
    raw = read_raw_metrics(spark, f"{data_root}/odd/raw_metrics.parquet")
    folder = f"{scratch}/table"
    warehouse_text_append(raw, folder)
    columns = [f.name for f in RAW_METRICS.fields]
    back = decode_delimited(read_lines(spark, folder), columns, ("timestamp", "host"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)
    warehouse_text_append(raw, folder)
    assert read_lines(spark, folder).count() == 2 * raw.count()


def test_log_block_layout(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    from pyspark.sql import functions as F

    block = df.select(
        log_block(F.lit("2025-11-20 00:01:27.7").cast("timestamp"), [
            ("cpu_load_percent", F.lit(11.2)), ("ram_total_gb", F.lit(36.0)), ("ram_used_gb", F.lit(None).cast("double")),
        ])
    ).first()[0]
    assert block == "[2025-11-20 00:01:27]\n  cpu_load_percent = 11.2\n  ram_total_gb    = 36.0"
