"""Named queries over a folder of input tables (``<dir>/<table>.parquet``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. The ones
named after jobs run those jobs for real, writing their layers under a fresh
folder of the shared work root (``spark.checkpoint.dir``), and return what
the job stored. The others are lazy plans over the tables.

Inputs: ``price_messages`` (the price topic), ``dead_letters`` (the
dead-letter topic), ``bar_csv`` (the CSV history as text) and
``api_responses`` (landed quote responses).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import utc_now
from ..operators import cleaning as C
from ..operators import history as H
from ..operators import reconcile as R
from ..operators import topic_checks as Q
from ..operators import validation as V
from ..operators.messages import (
    decode_prices,
    dead_letter_fields,
    dead_letter_kinds,
    to_bronze,
)
from ..operators.metrics import monthly_metrics
from ..schemas import API_RESPONSE, BRONZE, GOLD, SILVER, SILVER_COLUMNS
from ..sources.files import Tables, read_csv_text
from ..sources.layers import new_run_dir, read_layer
from ..sources.topics import FileTopic, stream_path
from ..streaming import counts as SC
from ..streaming import ingest as SI
from ..streaming.landing import start_response_landing
from . import jobs
from .refresh import Layout, full_refresh, publish_and_build

SILVER_OUT = [c for c in SILVER_COLUMNS if c != "ingested_at"]


def _layout(spark: SparkSession, tables_dir: str, label: str) -> Layout:
    t = Tables(spark, tables_dir)
    return Layout(new_run_dir(spark, label), topic_segments=(t.path("price_messages"),),
                  dead_letter_segments=(t.path("dead_letters"),))


def _empty_layout(spark: SparkSession, label: str) -> Layout:
    return Layout(new_run_dir(spark, label))


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_bronze(Tables(spark, tables_dir).price_messages())


def _silver(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return C.build_silver(_bronze(spark, tables_dir), **kw)


def decoded_topic(spark: SparkSession, topic: FileTopic) -> DataFrame:
    """A topic's price messages decoded, with their partition (no broker time)."""
    decoded = decode_prices(topic.read(spark), keep=("partition",))
    return decoded.select("partition", *[c for c in BRONZE.fieldNames() if c != "kafka_timestamp"])


# ----------------------------------------------------------------- responses


def api_response_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily bar per well-formed day of each landed response."""
    return H.response_bars(Tables(spark, tables_dir).api_responses())


def api_response_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses without a series, with the reason, and malformed days."""
    return H.response_errors(Tables(spark, tables_dir).api_responses())


def latest_response_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of all responses merged per ticker and day, latest response winning."""
    return H.latest_response_bars(api_response_bars(spark, tables_dir))


def response_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested ticker: responses, usable ones and covered days."""
    return H.response_coverage(Tables(spark, tables_dir).api_responses())


# ------------------------------------------------------------- CSV history


def csv_history_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV history typed as the history merge reads it."""
    return H.typed_history(Tables(spark, tables_dir).bar_csv())


def history_merge_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History merge keyed on date alone (the lossy original behaviour)."""
    t = Tables(spark, tables_dir)
    return H.merge_history(H.typed_history(t.bar_csv()), H.response_bars(t.api_responses()), keys=("date",))


def job_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the history job over the CSV history and landed responses; return the snapshot."""
    t = Tables(spark, tables_dir)
    layout = _empty_layout(spark, "history")
    report = jobs.job_history(spark, t.api_responses(), layout.history_root, t.bar_csv(),
                              errors_path=layout.path("response_errors"))
    return H.typed_history(read_csv_text(spark, report.outputs["history"]))


# --------------------------------------------------------------- publishing


def csv_row_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV row with the publisher's rejection reason, or null."""
    return V.verdicts(Tables(spark, tables_dir).bar_csv())


def publish_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, sent and rejected by one publish of the CSV history."""
    return V.summary(V.check_rows(Tables(spark, tables_dir).bar_csv()))


def symbol_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's stable price-topic partition and its row count."""
    return V.symbol_partitions(Tables(spark, tables_dir).bar_csv())


def encoded_price_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid CSV row as the key, value and partition of a price record."""
    checked = V.check_rows(Tables(spark, tables_dir).bar_csv())
    return V.encode_messages(V.published_rows(checked, utc_now()))


def dead_letter_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead letters one publish of the CSV history sends."""
    return V.dead_letters(V.check_rows(Tables(spark, tables_dir).bar_csv()), utc_now())


def job_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the publish job into a fresh topic and return the published messages, decoded."""
    layout = _empty_layout(spark, "publish")
    jobs.job_publish(spark, Tables(spark, tables_dir).bar_csv(), layout.price_topic, layout.dead_letter_topic, "publish")
    return decoded_topic(spark, layout.price_topic)


def history_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the history from responses, then publish the merged history."""
    t = Tables(spark, tables_dir)
    layout = _empty_layout(spark, "history-to-topic")
    snapshot = jobs.job_history(spark, t.api_responses(), layout.history_root, t.bar_csv()).outputs["history"]
    jobs.job_publish(spark, snapshot, layout.price_topic, layout.dead_letter_topic, "history")
    return decoded_topic(spark, layout.price_topic).drop("processed_at")


# --------------------------------------------------------------- dead letters


def dead_letter_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol, reason and rejection time of every dead letter."""
    return dead_letter_fields(Tables(spark, tables_dir).dead_letters())


def dead_letter_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters counted by kind of reason."""
    kinds = dead_letter_kinds(Tables(spark, tables_dir).dead_letters())
    return kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("messages"))


def dead_letter_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-validate dead letters with their latest corrections; republish those that pass now, each once."""
    t = Tables(spark, tables_dir)
    topic = _empty_layout(spark, "replay").price_topic
    return R.replay_dead_letters(t.dead_letters(), topic, utc_now(), run_id="replay", corrections=t.read("dead_letter_fixes"))


# ------------------------------------------------------------- topic checks


def exact_duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages repeating an earlier payload byte for byte."""
    return Q.exact_duplicates(Tables(spark, tables_dir).price_messages())


def out_of_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose broker time runs behind an earlier offset of their partition."""
    return Q.out_of_order(Tables(spark, tables_dir).price_messages())


def symbol_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker texts differing only by case or surrounding space."""
    return Q.symbol_text_variants(Tables(spark, tables_dir).price_messages())


def key_symbol_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose record key disagrees with the payload ticker."""
    return Q.key_symbol_mismatch(Tables(spark, tables_dir).price_messages())


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: messages, offset and time span, unreadable payloads."""
    return Q.partition_summary(Tables(spark, tables_dir).price_messages())


# ------------------------------------------------------------------- silver


def job_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the price topic into bronze with the streaming job; return bronze."""
    layout = _layout(spark, tables_dir, "bronze")
    jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint)
    return read_layer(spark, layout.bronze, BRONZE)


def bronze_keep_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze that also keeps each message's raw payload."""
    layout = _layout(spark, tables_dir, "bronze-raw")
    jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint, keep_raw=True)
    return spark.read.parquet(layout.bronze)


def job_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the topic into bronze, rebuild silver; return stored silver."""
    layout = _layout(spark, tables_dir, "silver")
    jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint)
    jobs.job_silver(spark, layout.bronze, layout.silver)
    return read_layer(spark, layout.silver, SILVER)


def silver_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five silver rows the silver job previews after its write."""
    layout = _layout(spark, tables_dir, "silver-preview")
    jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint)
    return jobs.job_silver(spark, layout.bronze, layout.silver).preview.select(*SILVER_OUT)


def silver_keep_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver keeping valid bars with unparsable dates under a null date."""
    return _silver(spark, tables_dir, keep_undated=True)


def silver_plain_doubles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with range and change taken in binary floating point."""
    return _silver(spark, tables_dir, exact_arithmetic=False).select("date", "symbol", "daily_range", "price_change", "close")


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message silver drops, with the first rule it fails, written beside silver."""
    layout = _layout(spark, tables_dir, "quarantine")
    path = layout.path("silver_rejects")
    jobs.job_quarantine(spark, layout.price_topic, path)
    return spark.read.parquet(path)


def bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver bar: valid versions received and how their closes differ."""
    return C.versions_summary(_bronze(spark, tables_dir))


def silver_suspect_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver bars with inconsistent prices."""
    return C.suspect_bars(_silver(spark, tables_dir))


def latest_bar_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's bar on its most recent day in silver."""
    return C.latest_bar(_silver(spark, tables_dir))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: first and last day, bars and months in silver."""
    return C.coverage(_silver(spark, tables_dir))


def csv_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the CSV history, ingest it into bronze and build silver."""
    layout = _empty_layout(spark, "csv-silver")
    publish_and_build(spark, layout, Tables(spark, tables_dir).bar_csv(), "csv", through="silver")
    return read_layer(spark, layout.silver, SILVER).select(
        "date", "symbol", "open", "high", "low", "close", "volume", "daily_range", "price_change"
    )


# --------------------------------------------------------------------- gold


def topic_to_monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly metrics straight from the price topic in one plan, nothing stored."""
    return monthly_metrics(_silver(spark, tables_dir))


def gold_plain_doubles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly metrics in binary floating point throughout."""
    return monthly_metrics(_silver(spark, tables_dir, exact_arithmetic=False), exact_arithmetic=False)


def monthly_metrics_keep_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly metrics with undated bars under a null month."""
    return monthly_metrics(_silver(spark, tables_dir, keep_undated=True))


def job_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and gold jobs in sequence; return stored gold."""
    layout = _layout(spark, tables_dir, "gold")
    jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint)
    jobs.job_silver(spark, layout.bronze, layout.silver)
    jobs.job_gold(spark, layout.silver, layout.gold)
    return read_layer(spark, layout.gold, GOLD)


def gold_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten gold rows in symbol and month order, numbered."""
    layout = _layout(spark, tables_dir, "gold-preview")
    jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint)
    jobs.job_silver(spark, layout.bronze, layout.silver)
    return jobs.job_gold(spark, layout.silver, layout.gold).preview


def csv_to_monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the CSV history, ingest, rebuild silver and gold; return gold."""
    layout = _empty_layout(spark, "csv-gold")
    publish_and_build(spark, layout, Tables(spark, tables_dir).bar_csv(), "csv")
    return read_layer(spark, layout.gold, GOLD)


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows held by each stored layer after a full run, each counted once."""
    t = Tables(spark, tables_dir)
    layout = _layout(spark, tables_dir, "layer-counts")
    history = jobs.job_history(spark, t.api_responses(), layout.history_root, t.bar_csv())
    bronze = jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint)
    silver = jobs.job_silver(spark, layout.bronze, layout.silver)
    gold = jobs.job_gold(spark, layout.silver, layout.gold)
    rows = [
        ("history", history.counts["history_rows"]),
        ("bronze", bronze.counts["added"]),
        ("silver", silver.counts["silver_rows"]),
        ("gold", gold.counts["gold_rows"]),
    ]
    return spark.createDataFrame(rows, "layer string, rows bigint")


def reconcile_history_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars missing from the merged history or silver, or differing between them."""
    t = Tables(spark, tables_dir)
    merged = H.merge_history(H.typed_history(t.bar_csv()), H.response_bars(t.api_responses()))
    return R.reconcile(merged, _silver(spark, tables_dir))


# ------------------------------------------------------- incremental, streams


def stream_hourly_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and valid messages per ticker and broker hour, as a stream."""
    layout = _layout(spark, tables_dir, "hourly-counts")
    path = layout.path("hourly_counts")
    SI.run(SC.start_hourly_message_counts(layout.price_topic.read_stream(spark), path, layout.path("_checkpoints", "hourly")))
    return SC.read_hourly_message_counts(spark, path)


def stream_dead_letter_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters per broker hour and reason kind, as a stream."""
    layout = _layout(spark, tables_dir, "dead-letter-rate")
    path = layout.path("dead_letter_rate")
    SI.run(SC.start_dead_letter_rate(layout.dead_letter_topic.read_stream(spark), path, layout.path("_checkpoints", "dlq")))
    return SC.read_dead_letter_rate(spark, path)


def monitor_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol, close and volume of every price message, as a stream."""
    layout = _layout(spark, tables_dir, "monitor-prices")
    out = layout.path("monitor")
    SI.run(SI.start_price_monitor(layout.price_topic.read_stream(spark), out, layout.path("_checkpoints", "monitor")))
    return spark.read.parquet(out)


def monitor_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol and reason of every dead letter, as a stream."""
    layout = _layout(spark, tables_dir, "monitor-dlq")
    out = layout.path("monitor")
    SI.run(SI.start_dead_letter_monitor(layout.dead_letter_topic.read_stream(spark), out, layout.path("_checkpoints", "monitor")))
    return spark.read.parquet(out)


def monitor_invalid_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message silver will drop, with its reason, as a stream."""
    layout = _layout(spark, tables_dir, "monitor-invalid")
    out = layout.path("monitor")
    SI.run(SI.start_invalid_price_monitor(layout.price_topic.read_stream(spark), out, layout.path("_checkpoints", "monitor")))
    return spark.read.parquet(out)


def stream_response_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses flattened into bars by a stream; errors go to a side output."""
    t = Tables(spark, tables_dir)
    layout = _empty_layout(spark, "response-landing")
    responses = spark.readStream.schema(t.read("api_responses").schema).parquet(stream_path(spark, t.path("api_responses")))
    responses = responses.select(*API_RESPONSE.fieldNames())
    bars_q, errors_q = start_response_landing(
        responses, layout.path("bars"), layout.path("errors"), layout.path("_checkpoints")
    )
    SI.run(bars_q)
    SI.run(errors_q)
    return spark.read.parquet(layout.path("bars"))
