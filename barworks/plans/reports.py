"""Named queries that report on bars over time and on changes between layers.

Each takes ``(spark, tables_dir)`` like those of :mod:`barworks.plans.queries`. The ones that
change stored tables run the jobs for real, in a fresh folder of the shared work root.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import utc_now
from ..operators import cleaning as C
from ..operators import revisions as R
from ..operators import series as S
from ..operators.messages import decode_prices, to_bronze
from ..operators.metrics import monthly_metrics
from ..schemas import GOLD, SILVER
from ..sources import storage
from ..sources.bronze import read_bronze
from ..sources.files import Tables
from ..sources.layers import new_run_dir, overwrite_layer, read_layer
from ..sources.serving import derby_serving
from ..sources.topics import FileTopic
from ..streaming.ingest import run
from ..streaming.upserts import PRICE_JUMPS, BarMaintainer
from . import jobs
from .queries import decoded_topic
from .refresh import Layout

# The period that withdraw_faulty_publish takes back, and the load that serving_matches_gold starts from.
SPRING_2026 = tuple(_dt.datetime(2026, month, 1, tzinfo=_dt.timezone.utc) for month in (4, 7))


def _layout(spark: SparkSession, tables_dir: str, label: str) -> Layout:
    return Layout(new_run_dir(spark, label), topic_segments=(Tables(spark, tables_dir).path("price_messages"),))


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_bronze(Tables(spark, tables_dir).price_messages())


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.build_silver(_bronze(spark, tables_dir))


def bar_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value each bar has held, and from when to when."""
    return R.bar_timeline(_bronze(spark, tables_dir))


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly figures that changed after the month had ended."""
    return R.restated_months(_bronze(spark, tables_dir))


def reject_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that silver drops per reason and broker day."""
    return C.reject_trend(decode_prices(Tables(spark, tables_dir).price_messages()))


def missing_trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of trading days that a ticker misses between its first and last bar."""
    return S.missing_days(_silver(spark, tables_dir))


def monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's return from one month-end close to the next."""
    return S.monthly_returns(_silver(spark, tables_dir))


def daily_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver bar's daily return, moving averages and volatility."""
    return S.daily_indicators(_silver(spark, tables_dir))


def trace_silver_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic message and the quote response that each silver bar came from."""
    t = Tables(spark, tables_dir)
    return R.trace_bars(decode_prices(t.price_messages(), keep=("partition", "offset")), t.api_responses())


def versioned_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load silver month by month of broker time; count what each load added, changed and left."""
    layout = _layout(spark, tables_dir, "versioned-silver")
    jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint)
    counts = jobs.job_load_months(spark, layout.bronze, layout.silver).counts
    return spark.createDataFrame([(load, *n) for load, n in counts.items()], "load string, added long, changed long, unchanged long")


def withdraw_faulty_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdraw the messages of April to June 2026 from all tables; return the serving table."""
    layout = _layout(spark, tables_dir, "withdraw")
    serving = derby_serving(layout.path("serving_db"))
    maintainer = BarMaintainer(layout.silver, layout.gold, serving=serving)
    jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint)
    maintainer.merge_bronze(read_bronze(spark, layout.bronze))
    jobs.job_withdraw(spark, layout.bronze, maintainer, *SPRING_2026)
    return serving.read(spark)


def serving_matches_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in which the serving table, loaded before July 2026, differs from gold before and after a reload."""
    layout = _layout(spark, tables_dir, "serving-check")
    serving = derby_serving(layout.path("serving_db"))
    jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint)
    early = read_bronze(spark, layout.bronze).where(C.broker_time_within(_dt.datetime(1, 1, 2, tzinfo=_dt.timezone.utc), SPRING_2026[1]))
    serving.replace_all(monthly_metrics(C.build_silver(early)))
    jobs.job_silver(spark, layout.bronze, layout.silver)
    jobs.job_gold(spark, layout.silver, layout.gold)
    path = layout.path("differences")
    for checked in ("before", "after"):
        found = R.table_differences(serving.read(spark), read_layer(spark, layout.gold, GOLD))
        overwrite_layer(found.select(F.lit(checked).alias("checked"), "*"), storage.join(path, checked))
        if checked == "before":
            jobs.job_serve(spark, layout.gold, serving)
    return spark.read.parquet(*[storage.join(path, checked) for checked in ("before", "after")])


def publish_changed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the merged history's bars that silver lacks or holds with other values; return the messages."""
    t = Tables(spark, tables_dir)
    layout = _layout(spark, tables_dir, "publish-changes")
    jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint)
    jobs.job_silver(spark, layout.bronze, layout.silver)
    snapshot = jobs.job_history(spark, t.api_responses(), layout.history_root, t.bar_csv()).outputs["history"]
    silver = read_layer(spark, layout.silver, SILVER)
    jobs.job_publish_changes(spark, snapshot, silver, layout.price_topic, layout.dead_letter_topic, "changes", utc_now())
    sent = FileTopic(layout.price_topic.name, layout.price_topic.root)  # without the messages from before
    return decoded_topic(spark, sent).drop("processed_at")


def stream_price_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the price topic; keep an alert for each bar whose close jumps by more than a tenth."""
    layout = _layout(spark, tables_dir, "price-jumps")
    maintainer = BarMaintainer(layout.silver, jumps_path=layout.path("price_jumps"))
    run(maintainer.start(layout.price_topic.read_stream(spark), layout.path("_checkpoints", "price_jumps")))
    return read_layer(spark, maintainer.jumps_path, PRICE_JUMPS)
