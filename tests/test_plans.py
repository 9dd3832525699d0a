"""Physical plans: filters reach the scan, no Python runs per row, no window
or exchange gathers the whole table in one partition."""

from hostgauge.operators.history import trailing_history
from hostgauge.operators.reconcile import unlanded_readings
from hostgauge.operators.trailing import sample_points
from hostgauge.plans.jobs import net_ratio_summary
from hostgauge.sources.tables import read_host_counters, read_raw_metrics

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_the_text_range_to_the_scan(spark, data_root):
    raw = read_raw_metrics(spark, f"{data_root}/sf0.01/raw_metrics.parquet")
    plan = plan_text(net_ratio_summary(raw))
    assert "Or(LessThan(timestamp,0),And(GreaterThanOrEqual(timestamp," in plan or (
        "Or(LessThan(timestamp,0),GreaterThanOrEqual(timestamp," in plan and "Or(LessThan(timestamp,0),LessThan(timestamp,2" in plan
    )
    assert "ReadSchema: struct<timestamp:string,net_in_total_mb:double,net_out_total_mb:double>" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_history_has_no_single_partition_step(spark, data_root):
    raw = read_raw_metrics(spark, f"{data_root}/sf0.01/raw_metrics.parquet")
    for keys in ((), ("host",)):
        plan = plan_text(trailing_history(sample_points(raw, keys), keys))
        assert "SinglePartition" not in plan
        assert not any(node in plan for node in PYTHON_NODES)


def test_history_by_host_shuffles_the_samples_once(spark, data_root):
    raw = read_raw_metrics(spark, f"{data_root}/sf0.01/raw_metrics.parquet")
    plan = plan_text(trailing_history(sample_points(raw, ["host"]), ["host"]))
    assert plan.count("Exchange ") == plan.count("FileScan parquet") == 1


def test_unlanded_readings_shuffle_both_tables_once(spark, data_root):
    counters = read_host_counters(spark, f"{data_root}/sf0.01/host_counters.parquet")
    plan = plan_text(unlanded_readings(counters, read_raw_metrics(spark, f"{data_root}/sf0.01/raw_metrics.parquet")))
    assert plan.count("Exchange ") == 1 and plan.count("FileScan parquet") == 2
