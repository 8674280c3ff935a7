import os

from barworks.operators.cleaning import build_silver
from barworks.operators.metrics import monthly_metrics
from barworks.plans import queries as q
from barworks.schemas import BRONZE
from barworks.sources.layers import read_layer


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_evaluation_in_the_core_plans(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    for fn in (q.topic_to_monthly_metrics, q.silver_rejects, q.api_response_bars, q.csv_row_verdicts,
               q.out_of_order_messages, q.exact_duplicate_messages, q.response_coverage):
        text = plan_text(fn(spark, sf))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, fn.__name__


def test_silver_filters_reach_the_bronze_scan(spark, workdir):
    path = os.path.join(workdir, "bronze")
    spark.createDataFrame([], BRONZE).write.parquet(path)
    plan = plan_text(monthly_metrics(build_silver(read_layer(spark, path, BRONZE))))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    for f in ("IsNotNull(symbol)", "IsNotNull(source)", "GreaterThan(close,0.0)", "GreaterThan(volume,0)"):
        assert f in pushed
    # duplicates collapse before the shuffle: a partial aggregate sits below the first exchange
    steps = plan[plan.index("\n(1) ") :]  # the scan comes first
    assert steps.index("partial_max(struct(kafka_timestamp") < steps.index(") Exchange")


def test_out_of_order_windows_are_per_offset_block(spark, data_root):
    text = plan_text(q.out_of_order_messages(spark, os.path.join(data_root, "sf0.001")))
    windows = [line for line in text.splitlines() if line.startswith("Arguments") and "specifiedwindowframe" in line.lower()]
    inside = [w for w in windows if "offset" in w and "ASC" in w]
    assert inside and all("_block" in w for w in inside)
