"""Topics: the price topic and the dead-letter topic.

Two transports carry the same record shape (``key, value, topic, partition,
offset, timestamp, timestampType``):

* :class:`KafkaTopic` uses Spark's Kafka source and sink
  (``spark-sql-kafka-0-10`` must be on the classpath);
* :class:`FileTopic` keeps records as Parquet files under one folder and reads
  them as a file stream. It serves tests and deployments without a broker.

A file topic can also list *segments*: Parquet files or folders that already
hold earlier records of the topic (for instance a landed export). They are
read before the topic's own folder, batch and stream alike.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.values import epoch_micros, utc_now
from ..schemas import TOPIC_RECORD
from . import storage

# Delivery settings of the publisher: all acks, 3 retries, 5 ms linger,
# 16 KB batches, no compression, 30 s request timeout.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "16384",
    "kafka.compression.type": "none",
    "kafka.request.timeout.ms": "30000",
}


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream accepts: folders and globs as they are, a single file as an exact glob."""
    if any(ch in path for ch in "*?[{") or not storage.is_file(spark, path):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


# Upper bound of one micro-batch when a stream catches up on a backlog.
MAX_FILES_PER_TRIGGER = 1000
MAX_OFFSETS_PER_TRIGGER = 50_000_000


@dataclass
class KafkaTopic:
    """A topic on a Kafka cluster."""

    name: str
    bootstrap_servers: str
    options: dict = field(default_factory=dict)

    def _reader_options(self, fail_on_data_loss: bool) -> dict:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(fail_on_data_loss).lower(),
            **self.options,
        }

    def read_stream(self, spark: SparkSession, fail_on_data_loss: bool = False) -> DataFrame:
        opts = {"maxOffsetsPerTrigger": str(MAX_OFFSETS_PER_TRIGGER), **self._reader_options(fail_on_data_loss)}
        return spark.readStream.format("kafka").options(**opts).load()

    def read(self, spark: SparkSession) -> DataFrame:
        opts = self._reader_options(False)
        opts["endingOffsets"] = "latest"
        return spark.read.format("kafka").options(**opts).load()

    def publish(self, records: DataFrame, run_id: str | None = None, timestamp: _dt.datetime | None = None) -> None:
        """Send ``key, value, partition`` rows; the broker assigns offsets and times."""
        self.send(records.withColumn("topic", F.lit(self.name)))

    def send(self, records: DataFrame) -> None:
        """Send ``topic, key, value, partition`` rows to the topics of this cluster that they name."""
        (
            records.select("topic", "key", "value", "partition")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .options(**PRODUCER_OPTIONS)
            .options(**self.options)
            .save()
        )


@dataclass
class FileTopic:
    """A topic stored as Parquet record files under ``root``.

    Each publish run writes a hidden folder and renames it to ``run=<id>`` when
    it is complete, so readers see all of a run or nothing. Publishing a run id that is already committed is a no-op,
    which makes reruns and retries exactly-once per run.

    Offsets are unique and increasing within each partition but may be sparse:
    a run takes offsets above every offset already in the topic, spread by
    ``monotonically_increasing_id`` so no task has to number rows serially.
    Each run records its highest offset in a small marker, so the next run
    finds its starting offset without scanning the topic; segments are
    scanned once, for their ``offset`` column only.
    """

    name: str
    root: str
    segments: tuple[str, ...] = ()

    def _own_files(self) -> str:
        return storage.join(self.root, "run=*", "*.parquet")

    def _has_own_files(self, spark: SparkSession) -> bool:
        return any(
            n.startswith("run=") and storage.exists(spark, storage.join(self.root, n, "_SUCCESS"))
            for n in storage.list_names(spark, self.root)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        parts = [spark.read.schema(TOPIC_RECORD).parquet(s) for s in self.segments]
        if self._has_own_files(spark):
            parts.append(spark.read.schema(TOPIC_RECORD).parquet(self._own_files()))
        if not parts:
            return spark.createDataFrame([], TOPIC_RECORD)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*TOPIC_RECORD.fieldNames())

    def read_stream(self, spark: SparkSession, fail_on_data_loss: bool = False) -> DataFrame:
        """The topic as a stream; each source keeps its own position in the checkpoint.

        With ``fail_on_data_loss=False`` files removed by retention before they
        were read are skipped and the stream continues with what remains.
        """
        storage.mkdirs(spark, self.root)

        def reader(path: str) -> DataFrame:
            r = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
            if not fail_on_data_loss:
                r = r.option("ignoreMissingFiles", "true")
            return r.parquet(path)

        streams = [reader(stream_path(spark, s)) for s in self.segments]
        streams.append(reader(stream_path(spark, self._own_files())))
        out = streams[0]
        for s in streams[1:]:
            out = out.unionByName(s)
        return out.select(*TOPIC_RECORD.fieldNames())

    def committed(self, spark: SparkSession, run_id: str) -> bool:
        return storage.exists(spark, storage.join(self.root, f"run={run_id}", "_SUCCESS"))

    def _tops(self, records: DataFrame) -> dict:
        """The highest offset of some records, and their latest broker time in microseconds."""
        top = records.agg(F.max("offset"), F.max(F.unix_micros("timestamp"))).first()
        return {"max_offset": top[0], "max_time": top[1]}

    def _high_water(self, spark: SparkSession) -> tuple[int, int]:
        """The highest offset and latest broker time in the topic; -1 where it is empty."""
        tops = []
        for name in storage.list_names(spark, self.root):
            folder = storage.join(self.root, name)
            mark = storage.join(folder, "_HIGH_WATER")
            if not name.startswith("run=") or not storage.exists(spark, storage.join(folder, "_SUCCESS")):
                continue
            if storage.exists(spark, mark):
                tops.append(json.loads(storage.read_text(spark, mark)))
            else:  # files that were put there without a publish
                tops.append(self._tops(spark.read.schema(TOPIC_RECORD).parquet(folder)))
        if self.segments:
            mark = storage.join(self.root, "_SEGMENTS_HIGH_WATER")
            if not storage.exists(spark, mark):
                storage.mkdirs(spark, self.root)
                top = self._tops(spark.read.schema(TOPIC_RECORD).parquet(*self.segments))
                storage.write_text(spark, mark, json.dumps(top))
            tops.append(json.loads(storage.read_text(spark, mark)))
        return tuple(max([-1, *(t[key] for t in tops if t[key] is not None)]) for key in ("max_offset", "max_time"))

    def publish(self, records: DataFrame, run_id: str, timestamp: _dt.datetime | None = None) -> bool:
        """Append ``key, value, partition`` rows as run ``run_id``; False if already there.

        The broker time is ``timestamp`` (now, by default), or just after the latest one in the topic if
        that is later: new messages always count as the latest.
        """
        return bool(publish_together(records.withColumn("topic", F.lit(self.name)), [self], run_id, timestamp))

    def _commit(self, spark: SparkSession, staged: str, run_id: str, top: dict) -> None:
        storage.write_text(spark, storage.join(staged, "_HIGH_WATER"), json.dumps(top))
        storage.write_text(spark, storage.join(staged, "_SUCCESS"), "")
        storage.mkdirs(spark, self.root)
        storage.rename(spark, staged, storage.join(self.root, f"run={run_id}"))


def publish_together(
    records: DataFrame, topics: list, run_id: str, timestamp: _dt.datetime | None = None
) -> list[str]:
    """Append ``topic, key, value, partition`` rows to the topics that they name, in one pass over the input.

    Returns the names of the topics written to; one that holds run ``run_id`` already gets nothing more.
    """
    if isinstance(topics[0], KafkaTopic):
        topics[0].send(records)
        return [t.name for t in topics]
    spark = records.sparkSession
    missing = [t for t in topics if not t.committed(spark, run_id)]
    if not missing:
        return []
    moment, offset, tops = F.lit(None).cast("long"), F.lit(None).cast("long"), []
    for t in missing:
        last_offset, last_time = t._high_water(spark)
        time = max(epoch_micros(timestamp or utc_now()), last_time + 1)
        own = F.col("topic") == t.name
        offset = F.when(own, F.lit(last_offset + 1) + F.monotonically_increasing_id()).otherwise(offset)
        moment = F.when(own, F.lit(time)).otherwise(moment)
        tops.append({"max_time": time})
    out = records.where(F.col("topic").isin([t.name for t in missing])).select(
        "key", "value", "topic", F.col("partition").cast("int"), offset.alias("offset"),
        F.timestamp_micros(moment).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    seen = Observation(f"offsets-{run_id}")
    highest = [F.max(F.when(F.col("topic") == t.name, F.col("offset"))).alias(f"top{i}") for i, t in enumerate(missing)]
    staged = storage.join(missing[0].root, f"_staged-{uuid.uuid4().hex}")
    writer = out.observe(seen, *highest)
    if len(missing) == 1:
        writer.write.parquet(staged)
    else:
        writer.withColumn("to", F.col("topic")).write.partitionBy("to").parquet(staged)
    for i, (t, top) in enumerate(zip(missing, tops)):
        folder = staged if len(missing) == 1 else storage.join(staged, f"to={t.name}")
        if not storage.exists(spark, folder):  # no row for this topic: its run is empty
            out.where("false").write.parquet(folder)
        t._commit(spark, folder, run_id, {"max_offset": seen.get[f"top{i}"], **top})
    return [t.name for t in missing]
