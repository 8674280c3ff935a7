"""Hourly counts as streams: price messages per ticker, dead letters per reason kind.

Each micro-batch is counted by itself and written to a folder of its own, and
reading adds the batches up. So a message counts however late it comes, no state
is kept, and a batch that is repeated after a failure replaces its earlier counts.
A stream that starts afresh, under another checkpoint, reads all messages again; its counts go to a folder
of its own and take the place of the earlier ones.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.cleaning import reject_reason
from ..operators.messages import dead_letter_kinds, decode_prices
from ..sources import storage
from ..sources.layers import read_layer

HOURLY_COUNTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("valid", T.LongType()),
    ]
)
DEAD_LETTER_RATE = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("messages", T.LongType()),
    ]
)


def hourly_message_counts(records: DataFrame) -> DataFrame:
    """Messages and silver-valid messages per payload ticker and broker hour."""
    decoded = decode_prices(records)
    return decoded.groupBy("symbol", F.window("kafka_timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(reject_reason().isNull()).alias("valid")
    ).select("symbol", F.col("w.start").alias("hour_start"), "messages", "valid")


def dead_letter_rate(records: DataFrame) -> DataFrame:
    """Dead letters per broker hour and kind of reason."""
    kinds = dead_letter_kinds(records)
    return kinds.groupBy(F.window("timestamp", "1 hour").alias("w"), "kind").agg(
        F.count(F.lit(1)).alias("messages")
    ).select(F.col("w.start").alias("hour_start"), "kind", "messages")


# Names the folder of the stream whose counts are read.
CURRENT = "_CURRENT"


def _start(records: DataFrame, count, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    spark = records.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        own = f"stream={json.loads(storage.read_text(spark, storage.join(checkpoint, 'metadata')))['id']}"
        count(batch).write.mode("overwrite").parquet(storage.join(path, own, f"batch={batch_id}"))
        if _current(spark, path) != own:
            storage.write_text(spark, storage.join(path, CURRENT), own)

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _current(spark: SparkSession, path: str) -> str | None:
    note = storage.join(path, CURRENT)
    return storage.read_text(spark, note) if storage.exists(spark, note) else None


def _read(spark: SparkSession, path: str, schema: T.StructType, keys: tuple[str, ...]) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in schema.fieldNames() if c not in keys]
    own = storage.join(path, _current(spark, path) or "none")
    return read_layer(spark, own, schema).groupBy(*keys).agg(*sums).select(*schema.fieldNames())


def start_hourly_message_counts(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(records, hourly_message_counts, path, checkpoint, available_now)


def read_hourly_message_counts(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, HOURLY_COUNTS, ("symbol", "hour_start"))


def start_dead_letter_rate(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(records, dead_letter_rate, path, checkpoint, available_now)


def read_dead_letter_rate(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, DEAD_LETTER_RATE, ("hour_start", "kind"))
