"""Column functions and row operators against plain Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from hostgauge.functions import bytes_to_gb, bytes_to_mb, iso_text, parse_sample_time
from hostgauge.operators.samples import config_group_lists, normalize_groups, strip_qualifiers


def test_unit_rounding_matches_python_round(spark):
    rng = random.Random(7)
    values = [134217728, 402653184, 1073741824, 131072, 393216, 0]
    values += [rng.randrange(0, 1 << 45) for _ in range(3000)]
    values += [(2 * k + 1) * 5368709 for k in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "b bigint")
    got = df.select("b", bytes_to_gb("b").alias("gb"), bytes_to_mb("b").alias("mb")).collect()
    for r in got:
        assert r.gb == round(r.b / 2**30, 2)
        assert r.mb == round(r.b / 2**20, 2)


def test_iso_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 11, 20, 0, 0, 0, 120000),), (dt.datetime(2025, 11, 20),), (None,)], "ts timestamp"
    )
    got = [r[0] for r in df.select(iso_text("ts")).collect()]
    assert got == ["2025-11-20T00:00:00.120000", "2025-11-20T00:00:00", None]


def test_parse_sample_time(spark):
    cases = {
        "2025-11-20T00:01:27.708708": dt.datetime(2025, 11, 20, 0, 1, 27, 708708),
        "2025-11-20T00:02:00": dt.datetime(2025, 11, 20, 0, 2),
        " 2025-11-20 00:02 ": dt.datetime(2025, 11, 20, 0, 2),
        "2025-11-20T00:02:00.5": dt.datetime(2025, 11, 20, 0, 2, 0, 500000),
        "2026-02-30T12:00:00": None,
        "2026-03-02T25:61:00": None,
        "2026-03-02T10:00:60": None,
        "02/03/2026 10:15:00": None,
        "": None,
        "NaN": None,
        "2025-11-20T00:02:00Z": None,
        "2025-11-20T00:02:00.1234567": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.t for r in df.select("s", parse_sample_time("s").alias("t")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_strip_qualifiers_two_rules(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "`raw_metrics.timestamp` int, `a.b.c` int, `a.` int, plain int")
    assert strip_qualifiers(df).columns == ["timestamp", "c", "a.", "plain"]
    assert strip_qualifiers(df, "raw_metrics.").columns == ["timestamp", "a.b.c", "a.", "plain"]


def test_group_normalisation(spark):
    assert normalize_groups([" NET", "cpu", "gpu"]) == ["cpu", "net"]
    assert normalize_groups(None) == []
    rows = [(1, [" NET", "cpu", "gpu"]), (2, None), (3, ["", "Ram ", "ram", "DISK"]), (4, [])]
    df = spark.createDataFrame(rows, "config_id bigint, metrics array<string>")
    got = {r.config_id: (r.groups, r.sample_columns) for r in config_group_lists(df).collect()}
    assert got[1] == (["cpu", "net"], ["timestamp", "cpu_load_percent", "net_in_total_mb", "net_out_total_mb"])
    assert got[2] == ([], ["timestamp"])
    assert got[3][0] == ["ram", "disk"]
    assert got[4] == ([], ["timestamp"])


def test_time_parse_is_independent_of_session_zone(spark):
    df = spark.createDataFrame([("2025-11-20T00:01:27.708708",)], "s string")
    before = df.select(F.unix_micros(parse_sample_time("s"))).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(F.unix_micros(parse_sample_time("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    want = (dt.datetime(2025, 11, 20, 0, 1, 27, 708708, tzinfo=dt.timezone.utc) - epoch) // dt.timedelta(microseconds=1)
    assert before == after == want
