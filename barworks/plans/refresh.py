"""Multi-stage refreshes built from the jobs, with a ledger for resuming.

A full refresh runs history -> publish -> bronze -> silver -> gold -> serve.
Each finished stage writes a marker file under the run's state folder; a rerun
of the same run skips finished stages and resumes at the first unfinished
one. Every stage is safe to repeat on its own: the history goes to a new
snapshot, a publish run id is sent once, bronze resumes from its checkpoint,
silver and gold are overwritten and the serving table is swapped in one
transaction.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..functions.values import utc_now
from ..operators.validation import DEAD_LETTER_TOPIC, PRICE_TOPIC
from ..sources import storage
from ..sources.files import latest_snapshot
from ..sources.serving import ServingTable
from ..sources.topics import FileTopic, KafkaTopic
from . import jobs

STAGES = ("history", "publish", "bronze", "silver", "gold", "serve")


@dataclass
class Layout:
    """Where one deployment keeps its data: all paths under ``root``; topics too, unless it names Kafka brokers."""

    root: str
    topic_segments: tuple[str, ...] = ()
    dead_letter_segments: tuple[str, ...] = ()
    bootstrap_servers: str | None = None

    def path(self, *parts: str) -> str:
        return storage.join(self.root, *parts)

    def _topic(self, name: str, segments: tuple[str, ...]) -> FileTopic | KafkaTopic:
        if self.bootstrap_servers:
            return KafkaTopic(name, self.bootstrap_servers)
        return FileTopic(name, self.path("topics", name), segments)

    @property
    def price_topic(self) -> FileTopic | KafkaTopic:
        return self._topic(PRICE_TOPIC, self.topic_segments)

    @property
    def dead_letter_topic(self) -> FileTopic | KafkaTopic:
        return self._topic(DEAD_LETTER_TOPIC, self.dead_letter_segments)

    @property
    def history_root(self) -> str:
        return self.path("history")

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def bronze_checkpoint(self) -> str:
        return self.path("_checkpoints", "bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def gold(self) -> str:
        return self.path("gold")


@dataclass
class Ledger:
    """Marks of the stages one run has finished, kept as small files beside the data."""

    spark: SparkSession
    folder: str
    counts: dict = field(default_factory=dict)

    def _mark(self, stage: str) -> str:
        return storage.join(self.folder, f"{stage}.done")

    def done(self, stage: str) -> bool:
        return storage.exists(self.spark, self._mark(stage))

    def finish(self, stage: str, detail: dict) -> None:
        storage.mkdirs(self.spark, self.folder)
        storage.write_text(self.spark, self._mark(stage), json.dumps(detail, default=str))

    def detail(self, stage: str) -> dict:
        return json.loads(storage.read_text(self.spark, self._mark(stage)))

    def accounts(self) -> list[tuple[str, int, int, int]]:
        """Rows read, rows in the result and rows rejected for each finished stage."""
        done = [(stage, self.detail(stage)) for stage in STAGES if self.done(stage)]
        return [(stage, *(detail[c] for c in ("rows_in", "rows_out", "rejected"))) for stage, detail in done]


def full_refresh(
    spark: SparkSession,
    layout: Layout,
    responses,
    serving: ServingTable,
    run_id: str,
    initial_history=None,
    clock: _dt.datetime | None = None,
    stop_after: str | None = None,
) -> Ledger:
    """Run (or resume) every stage of a refresh named ``run_id``.

    ``responses`` is a landing folder of response files or a DataFrame of them. ``initial_history`` is the CSV history (a path or a DataFrame of its text
    rows) to merge into when the layout has no snapshot yet. ``stop_after`` ends the run after that stage, leaving the
    rest for a later call.
    """
    ledger = Ledger(spark, layout.path("_runs", run_id))
    if ledger.done("clock"):
        moment = _dt.datetime.fromisoformat(ledger.detail("clock")["at"])
    else:
        moment = clock or utc_now()
        ledger.finish("clock", {"at": moment.isoformat()})
    for stage in STAGES:
        if ledger.done(stage):
            continue
        if stage == "history":
            source = latest_snapshot(spark, layout.history_root)
            source = source if source is not None else initial_history
            report = jobs.job_history(spark, responses, layout.history_root, source, label=run_id)
            detail = {"snapshot": report.outputs["history"], **report.counts}
        elif stage == "publish":
            snapshot = ledger.detail("history")["snapshot"]
            report = jobs.job_publish(spark, snapshot, layout.price_topic, layout.dead_letter_topic, run_id, moment)
            detail = report.counts
        elif stage == "bronze":
            detail = jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint).counts
        elif stage == "silver":
            detail = jobs.job_silver(spark, layout.bronze, layout.silver, clock=moment).counts
        elif stage == "gold":
            detail = jobs.job_gold(spark, layout.silver, layout.gold).counts
        else:
            detail = jobs.job_serve(spark, layout.gold, serving).counts
        ledger.finish(stage, detail)
        ledger.counts[stage] = detail
        if stop_after == stage:
            break
    return ledger


def publish_and_build(
    spark: SparkSession, layout: Layout, csv, run_id: str, clock: _dt.datetime | None = None,
    through: str = "gold",
) -> dict:
    """Publish a CSV history, drain the topic into bronze and rebuild silver (and gold)."""
    moment = clock or utc_now()
    counts = {}
    counts["publish"] = jobs.job_publish(spark, csv, layout.price_topic, layout.dead_letter_topic, run_id, moment).counts
    counts["bronze"] = jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint).counts
    counts["silver"] = jobs.job_silver(spark, layout.bronze, layout.silver, clock=moment).counts
    if through == "gold":
        counts["gold"] = jobs.job_gold(spark, layout.silver, layout.gold).counts
    return counts
