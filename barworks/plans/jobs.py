"""The pipeline's six jobs. Each takes its inputs and outputs as arguments.

=========  ===========================================================
history    landed quote responses + CSV history -> new history snapshot
publish    CSV history -> price topic + dead-letter topic, with a summary
bronze     price topic -> append-only bronze (incremental, checkpointed)
silver     bronze -> silver (overwritten in full)
gold       silver -> monthly metrics (overwritten in full, sorted)
serve      gold -> SQL serving table (replaced in one transaction)
=========  ===========================================================

Counts are observed during the writes, so no plan runs twice to report them;
previews read back the written files.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.values import utc_now
from ..operators import history as H
from ..operators import validation as V
from ..operators.cleaning import broker_day, broker_time_within, enrich, latest_versions, rejects, silver_versions
from ..operators.messages import decode_prices
from ..operators.metrics import first_rows, monthly_metrics, sort_monthly
from ..operators.reconcile import changed_bars
from ..operators.revisions import count_changes
from ..schemas import BRONZE, GOLD, SILVER
from ..sources import storage
from ..sources.files import (
    latest_snapshot,
    read_csv_text,
    read_history_text,
    read_landed_responses,
    snapshot_rows,
    write_history_snapshot,
)
from ..sources.bronze import note_withdrawal, read_bronze, withdrawn
from ..sources.layers import new_run_dir, overwrite_layer, read_layer, version_named
from ..sources.serving import ServingTable
from ..sources.topics import publish_together
from ..streaming.ingest import run_counting, start_bronze
from ..streaming.upserts import BarMaintainer

log = logging.getLogger("barworks")


@dataclass
class Report:
    """What a job did: row counts by name and where it wrote."""

    job: str
    counts: dict = field(default_factory=dict)
    outputs: dict = field(default_factory=dict)
    preview: DataFrame | None = None


def _account(rows_in: int, rows_out: int, rejected: int = 0) -> dict:
    """What every job reports alike: rows read, rows that its result holds, rows turned away."""
    return {"rows_in": rows_in, "rows_out": rows_out, "rejected": rejected}


def _text_rows(spark: SparkSession, source) -> DataFrame:
    """CSV history text rows from a path (read by header name) or a DataFrame of text."""
    if isinstance(source, DataFrame):
        return source
    return read_history_text(spark, source)


def job_history(
    spark: SparkSession,
    responses,
    history_root: str,
    history=None,
    errors_path: str | None = None,
    label: str | None = None,
) -> Report:
    """Merge the bars of landed responses into the history and write a new snapshot.

    ``responses`` is a landing folder of response files or a DataFrame of them.
    ``history`` (a CSV path, or a DataFrame of its text rows) defaults to the
    newest complete snapshot under ``history_root``; with none, the history
    starts empty. The earlier snapshot is left intact. Responses without a
    series and malformed days are written to ``errors_path`` when given.
    """
    if not isinstance(responses, DataFrame):
        responses = read_landed_responses(spark, responses)
    source = history if history is not None else latest_snapshot(spark, history_root)
    text = _text_rows(spark, source)
    known = snapshot_rows(spark, source) if isinstance(source, str) else None
    old_rows = text.count() if known is None else known
    # Bodies are large next to their bars, so each is parsed once and its days are kept for both outputs.
    seen, path = Observation("days"), storage.join(new_run_dir(spark, "response-days"), "days")
    good = F.count_if(F.col("problem").isNull())
    H.response_days(responses).observe(seen, good.alias("bars"), F.count("problem").alias("errors")).write.parquet(path)
    days = spark.read.parquet(path)
    snapshot, rows = write_history_snapshot(H.merge_history(H.typed_history(text), H.bars_of(days)), history_root, label)
    errors = int(seen.get["errors"])
    counts = {"history_rows": rows, "errors": errors, **_account(int(seen.get["bars"]) + old_rows, rows, errors)}
    report = Report("history", counts, {"history": snapshot})
    if errors_path:
        overwrite_layer(H.errors_of(days), errors_path)
        report.outputs["errors"] = errors_path
    log.info("history: %s rows in %s, %s errors", rows, snapshot, errors)
    return report


def job_publish(
    spark: SparkSession,
    csv,
    price_topic,
    dead_letter_topic,
    run_id: str,
    clock: _dt.datetime | None = None,
) -> Report:
    """Validate every CSV row; publish valid rows by symbol partition, dead-letter the rest.

    ``csv`` is a headed CSV path (a missing path fails the job) or a
    DataFrame of its text rows. ``run_id`` names this publish: rerunning a
    committed run sends nothing again.
    """
    moment = clock or utc_now()
    rows = csv if isinstance(csv, DataFrame) else read_csv_text(spark, csv)
    seen = Observation("rows")
    checked = V.check_rows(rows).observe(seen, F.count(F.lit(1)).alias("total"), F.count("error").alias("failed"))
    records = V.topic_records(checked, moment, price_topic.name, dead_letter_topic.name)
    wrote = publish_together(records, [price_topic, dead_letter_topic], run_id, moment)
    failed = int(seen.get["failed"]) if dead_letter_topic.name in wrote else 0
    sent = int(seen.get["total"] - seen.get["failed"]) if price_topic.name in wrote else 0
    counts = {"total": sent + failed, "sent": sent, "failed": failed, "topic": price_topic.name}
    report = Report("publish", {**counts, **_account(sent + failed, sent, failed)})
    log.info("publish %s: total=%d sent=%d failed=%d", run_id, sent + failed, sent, failed)
    return report


def job_publish_changes(
    spark: SparkSession,
    csv,
    silver: DataFrame,
    price_topic,
    dead_letter_topic,
    run_id: str,
    clock: _dt.datetime | None = None,
) -> Report:
    """Publish only the bars of a CSV history that silver lacks or holds with other values.

    Rows that fail validation are dead-lettered, as by :func:`job_publish`. Rows that silver's filters
    would drop, and those that it holds already, are left out. Once the messages are in silver, the next run
    sends nothing.
    """
    moment = clock or utc_now()
    rows = csv if isinstance(csv, DataFrame) else read_csv_text(spark, csv)
    checked = V.check_rows(rows)
    total, sent = Observation("total"), Observation("sent")
    seen = checked.observe(total, F.count(F.lit(1)).alias("n"), F.count("error").alias("failed"))
    changed = changed_bars(V.published_rows(seen, moment), silver).observe(sent, F.count(F.lit(1)).alias("n"))
    wrote = price_topic.publish(V.encode_messages(changed), run_id=run_id, timestamp=moment) is not False
    dead_letter_topic.publish(V.encode_dead_letters(V.dead_letters(checked, moment)), run_id=run_id, timestamp=moment)
    counts = {"total": 0, "sent": 0, "failed": 0, "left_out": 0}
    if wrote:
        counts |= {"total": int(total.get["n"]), "failed": int(total.get["failed"]), "sent": int(sent.get["n"])}
        counts["left_out"] = counts["total"] - counts["failed"] - counts["sent"]
    log.info("publish changes %s: %s", run_id, counts)
    return Report("publish_changes", {**counts, "topic": price_topic.name})


def job_withdraw(
    spark: SparkSession, bronze_path: str, maintainer: BarMaintainer, start: _dt.datetime, end: _dt.datetime
) -> Report:
    """Withdraw the messages of a period, by broker time, from bronze and all tables that follow from it.

    The end is not part of the period. Running it again, also after it stopped, changes nothing more.
    """
    period = broker_time_within(start, end)
    earlier = withdrawn(spark, bronze_path)
    rows = read_layer(spark, bronze_path, BRONZE).where(period | ~earlier)
    note_withdrawal(spark, bronze_path, start, end)
    maintainer.withdraw(rows, period)
    log.info("withdrawn: %s to %s", start, end)
    return Report("withdraw", {}, {"bronze": bronze_path})


def job_load_months(spark: SparkSession, bronze_path: str, silver_path: str, clock: _dt.datetime | None = None) -> Report:
    """Merge bronze into silver month by month of broker time (UTC), earliest first, and count what each load changed.

    Every load adds a version to silver, so the state after each month stays readable with ``read_layer(..., version=n)``.
    ``counts`` holds, for each month, the bars added, changed and left as they were. A month that has been loaded
    is passed over, unless more of its messages have come, and counts as it did; so a run that stopped can be repeated.
    """
    bronze = read_bronze(spark, bronze_path)
    month = F.date_format(broker_day("kafka_timestamp"), "yyyy-MM")
    months = bronze.groupBy(month.alias("month")).count().where("month is not null").orderBy("month").collect()
    maintainer, counts = BarMaintainer(silver_path, clock=clock), {}
    for load, messages in months:
        name = f"{load} with {messages} messages"
        if version_named(spark, silver_path, name) is None:
            maintainer.merge_bronze(bronze.where(month == load), name)
        version = version_named(spark, silver_path, name)
        counts[load] = count_changes(*(read_layer(spark, silver_path, SILVER, v) for v in (version - 1, version)))
    return Report("load_months", counts, {"silver": silver_path})


def job_bronze(
    spark: SparkSession, price_topic, bronze_path: str, checkpoint: str, keep_raw: bool = False,
    fail_on_data_loss: bool = False,
) -> Report:
    """Drain what the price topic holds past the checkpoint into bronze, then stop."""
    records = price_topic.read_stream(spark, fail_on_data_loss=fail_on_data_loss)
    _, added = run_counting(spark, lambda: start_bronze(records, bronze_path, checkpoint, keep_raw=keep_raw))
    return Report("bronze", {"added": added, **_account(added, added)}, {"bronze": bronze_path})


def job_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    exact_arithmetic: bool = True,
    keep_undated: bool = False,
    clock: _dt.datetime | None = None,
) -> Report:
    """Rebuild silver in full from the whole bronze table."""
    bronze, seen = read_bronze(spark, bronze_path), Observation("valid")
    valid = silver_versions(bronze, keep_undated).observe(seen, F.count(F.lit(1)).alias("n"))
    n = overwrite_layer(enrich(latest_versions(valid), exact_arithmetic, clock or utc_now()), silver_path)
    read = bronze.count()  # from the files' footers
    preview = read_layer(spark, silver_path, SILVER).limit(5)
    log.info("silver: %d rows", n)
    counts = {"silver_rows": n, **_account(read, n, read - int(seen.get["n"]))}
    return Report("silver", counts, {"silver": silver_path}, preview)


def job_quarantine(spark: SparkSession, price_topic, rejects_path: str) -> Report:
    """Write every price message silver drops, with its first failing rule, beside silver.

    Messages are identified by partition and offset, which bronze does not
    keep, so the quarantine is taken from the topic itself.
    """
    decoded = decode_prices(price_topic.read(spark), keep=("partition", "offset"))
    n = overwrite_layer(rejects(decoded), rejects_path)
    log.info("quarantine: %d messages", n)
    return Report("quarantine", {"rejected": n}, {"rejects": rejects_path})


def job_gold(spark: SparkSession, silver_path: str, gold_path: str, exact_arithmetic: bool = True) -> Report:
    """Rebuild the monthly metrics in full, sorted by symbol then month."""
    silver = read_layer(spark, silver_path, SILVER)
    n = overwrite_layer(sort_monthly(monthly_metrics(silver, exact_arithmetic)), gold_path)
    preview = first_rows(read_layer(spark, gold_path, GOLD), 10)
    log.info("gold: %d rows", n)
    return Report("gold", {"gold_rows": n, **_account(silver.count(), n)}, {"gold": gold_path}, preview)


def job_serve(spark: SparkSession, gold_path: str, serving: ServingTable) -> Report:
    """Replace the serving table's rows with gold, in one transaction."""
    gold = read_layer(spark, gold_path, GOLD)
    n = serving.replace_all(gold)
    log.info("serve: %d rows loaded", n)
    return Report("serve", {"loaded": n, **_account(gold.count(), n)}, {"serving": serving.table})
