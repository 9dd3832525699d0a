"""The trailing summary on the stored golden run and on hand-made edge cases."""

import datetime as dt
import random

import pytest

from hostgauge.operators.history import trailing_history
from hostgauge.operators.trailing import range_summary, sample_points, trailing_summary
from hostgauge.plans.jobs import net_ratio_summary

# The 39 stored samples of one host: time, MB received, MB sent.
GOLDEN = """\
2025-11-20T00:01:27.708708,4653.2,4345.94
2025-11-20T00:01:47.819433,4653.23,4345.98
2025-11-20T00:02:07.926350,4655.95,4346.07
2025-11-20T00:02:28.032336,4655.99,4346.13
2025-11-20T00:02:48.141810,4658.18,4346.21
2025-11-20T00:03:08.249107,4658.38,4346.3
2025-11-20T00:03:28.357631,4658.43,4346.36
2025-11-20T00:03:48.467379,4658.52,4346.44
2025-11-20T00:04:08.576612,4658.57,4346.47
2025-11-20T00:04:28.686093,4658.64,4346.6
2025-11-20T00:04:48.796630,4658.68,4346.67
2025-11-20T00:05:08.904605,4663.36,4346.87
2025-11-20T00:05:29.015646,4663.87,4346.94
2025-11-20T00:05:49.127043,4664.17,4347.17
2025-11-20T00:06:09.234326,4664.23,4347.23
2025-11-20T00:06:29.341563,4664.27,4347.29
2025-11-20T00:06:49.447128,4664.29,4347.31
2025-11-20T00:07:09.553703,4664.35,4347.36
2025-11-20T00:07:29.662121,4664.41,4347.47
2025-11-20T00:07:49.770433,4664.75,4347.55
2025-11-20T00:08:09.877559,4665.25,4347.76
2025-11-20T00:08:29.985208,4665.65,4347.84
2025-11-20T00:08:50.094513,4666.09,4348.07
2025-11-20T00:09:10.202627,4667.23,4348.17
2025-11-20T00:09:30.310645,4667.29,4348.29
2025-11-20T00:09:50.420308,4667.32,4348.33
2025-11-20T00:10:10.528069,4667.43,4348.39
2025-11-20T00:10:30.633894,4667.59,4348.44
2025-11-20T00:10:50.743375,4667.61,4348.46
2025-11-20T00:11:10.847108,4667.67,4348.52
2025-11-20T00:11:30.954302,4667.75,4348.65
2025-11-20T00:11:51.059233,4667.83,4348.73
2025-11-20T00:12:11.190654,4668.59,4349.25
2025-11-20T00:12:31.319919,4668.7,4349.33
2025-11-20T00:12:51.431837,4669.01,4349.43
2025-11-20T00:13:11.543650,4669.48,4349.81
2025-11-20T00:13:31.653988,4669.65,4350.01
2025-11-20T00:13:51.761906,4669.73,4350.12
2025-11-20T00:14:11.871526,4669.78,4350.19
"""

SCHEMA = "timestamp string, net_in_total_mb double, net_out_total_mb double, host string"


def frame(spark, rows, host="h"):
    return spark.createDataFrame([(t, i, o, host) for t, i, o in rows], SCHEMA)


def golden(spark):
    rows = []
    for line in GOLDEN.splitlines():
        t, i, o = line.split(",")
        rows.append((t, float(i), float(o)))
    return frame(spark, rows)


def test_golden_row(spark):
    (row,) = net_ratio_summary(golden(spark)).collect()
    assert row.window_start_ts == dt.datetime(2025, 11, 20, 0, 4, 28, 686093)
    assert row.window_end_ts == dt.datetime(2025, 11, 20, 0, 14, 11, 871526)
    assert row.points_count == 30
    assert abs(row.avg_ratio_in_out - 1.0731213783594304) < 1e-12


def test_golden_ignores_order_and_partitioning(spark):
    shuffled = golden(spark).repartition(7).orderBy("net_out_total_mb", ascending=False)
    (row,) = net_ratio_summary(shuffled).collect()
    assert row.points_count == 30
    assert abs(row.avg_ratio_in_out - 1.0731213783594304) < 1e-12


def test_history_last_row_is_the_summary(spark):
    history = trailing_history(sample_points(golden(spark))).orderBy("window_end_ts").collect()
    assert len(history) == 39
    last = history[-1]
    assert last.points_count == 30
    assert abs(last.avg_ratio_in_out - 1.0731213783594304) < 1e-12
    assert history[0].points_count == 1


def day(t):
    return f"2025-11-20T{t}"


EDGE_CASES = [
    ("open lower bound", [("00:00:00", 100, 1), ("00:00:00.000001", 2, 1), ("00:10:00", 4, 1)], 2, 3.0),
    ("zero divisor and null", [("00:00:00", 4, 2), ("00:01:00", 5, 0), ("00:02:00", None, 1)], 3, 2.0),
    ("every ratio null", [("00:00:00", 1, 0)], 1, None),
    ("duplicates", [("00:00:00", 2, 1), ("00:00:00", 2, 1), ("00:01:00", 5, 1)], 3, 3.0),
    ("mean of ratios", [("00:00:00", 1, 1), ("00:01:00", 9, 3)], 2, 2.0),
    ("late rows", [("00:20:00", 2, 1), ("00:15:00", 4, 1), ("00:05:00", 90, 1)], 2, 3.0),
]


@pytest.mark.parametrize("name,rows,count,mean", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases(spark, name, rows, count, mean):
    df = frame(spark, [(day(t), None if i is None else float(i), float(o)) for t, i, o in rows])
    (row,) = net_ratio_summary(df).collect()
    assert row.points_count == count
    assert (row.avg_ratio_in_out is None) if mean is None else abs(row.avg_ratio_in_out - mean) < 1e-12
    (hist,) = trailing_history(sample_points(df)).orderBy("window_end_ts", ascending=False).limit(1).collect()
    assert hist.points_count == count


def test_bad_timestamp_has_no_time(spark):
    # Made-up dirty rows: one text that is not a time.
    df = frame(spark, [("oops", 9.0, 1.0), (day("00:00:00"), 2.0, 1.0)])
    (row,) = net_ratio_summary(df).collect()
    assert (row.points_count, row.avg_ratio_in_out) == (1, 2.0)


@pytest.mark.parametrize("rows", [[("oops", 1.0, 1.0)], []])
def test_no_time_gives_no_row(spark, rows):
    assert net_ratio_summary(frame(spark, rows)).collect() == []


def test_keys_anchor_each_host(spark):
    a = [(day("00:00:00"), 1.0, 1.0), (day("00:30:00"), 3.0, 1.0)]
    b = [(day("01:00:00"), 5.0, 1.0)]
    nulls = [(day("00:00:00"), 8.0, 1.0)]
    df = frame(spark, a, "a").unionByName(frame(spark, b, "b")).unionByName(frame(spark, nulls, None))
    got = {r.host: (r.points_count, r.avg_ratio_in_out) for r in net_ratio_summary(df, keys=("host",)).collect()}
    assert got == {"a": (1, 3.0), "b": (1, 5.0), None: (1, 8.0)}


def test_range_summary_is_one_row_even_when_empty(spark):
    points = sample_points(golden(spark))
    start = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    (row,) = range_summary(points, start, start + dt.timedelta(hours=1)).collect()
    assert row.points_count == 0 and row.window_start_ts is None and row.avg_ratio_in_out is None


def test_backfill_anchor_reports_observed_end(spark):
    points = sample_points(golden(spark))
    anchor = dt.datetime(2025, 11, 20, 0, 5, 0, tzinfo=dt.timezone.utc)
    (row,) = trailing_summary(points, anchor=anchor).collect()
    assert row.window_end_ts == dt.datetime(2025, 11, 20, 0, 4, 48, 796630)
    assert row.points_count == 11


def test_history_by_host_across_hours_with_odd_rows(spark):
    rng = random.Random(5)
    start = dt.datetime(1969, 12, 31, 22)
    # On the minute, so that times repeat and lie exactly ten minutes apart; the hour's borders fall in many windows.
    rows = [(rng.choice(["a", "b", None]), start + dt.timedelta(minutes=rng.randrange(240)), rng.choice([None, 1.0, 2.5, 1e15])) for _ in range(500)]
    points = spark.createDataFrame([*rows, *rows[:40], ("a", None, 3.0), ("c", None, 3.0)], "host string, t timestamp, ratio double")
    want = {}
    for host, end, _ in rows:
        window = [(t, x) for h, t, x in rows + rows[:40] if h == host and end - dt.timedelta(minutes=10) < t <= end]
        ratios = [x for _, x in window if x is not None]
        want[host, end] = (min(t for t, _ in window), len(window), pytest.approx(sum(ratios) / len(ratios)) if ratios else None)
    for sub_buckets in (None, 1, 10):
        found = trailing_history(points, ["host"], sub_buckets=sub_buckets).collect()
        assert len(found) == len(want)
        assert {(r.host, r.window_end_ts): (r.window_start_ts, r.points_count, r.avg_ratio_in_out) for r in found} == want
    assert trailing_history(points.limit(0), ["host"]).collect() == []
