"""Streams over landed inputs: CSV bar files and quote responses.

CSV files are picked up by a file stream and each micro-batch is published as
one run (see :meth:`barworks.sources.topics.FileTopic.publish`): a batch
replayed after a failure finds its run committed and sends nothing twice.
Responses are flattened by two append-only queries, one for bars and one
for errors, each with its own checkpoint.
"""

from __future__ import annotations

import datetime as _dt
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.values import utc_now
from ..operators.history import response_bars, response_errors
from ..operators.validation import check_rows, topic_records
from ..sources import storage
from ..sources.files import read_csv_files
from ..sources.topics import MAX_FILES_PER_TRIGGER, publish_together
from .ingest import _start

# Row shape of Spark's binary file source; only ``path`` is read.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def start_csv_publisher(
    spark: SparkSession,
    landing: str,
    price_topic,
    dead_letter_topic,
    summary_path: str,
    checkpoint: str,
    available_now: bool = True,
    clock=None,
) -> StreamingQuery:
    """Publish each CSV file landing under ``landing`` once, even across restarts.

    The stream tracks file paths only, a bounded number for each batch; the files
    are then read as headed CSV, each by its own header. A per-file summary (total, sent, failed) is
    written for every batch.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        .load(landing)
        .select("path")
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.select("path").distinct().collect()]
        if not paths:
            return
        moment: _dt.datetime = clock() if clock else utc_now()
        checked = reduce(DataFrame.unionByName, (check_rows(rows, carry=("file",)) for rows in read_csv_files(spark, paths)))
        query = json.loads(storage.read_text(spark, storage.join(checkpoint, "metadata")))["id"]
        run_id = f"csv-{query}-{batch_id}"  # unique to this stream's checkpoint
        records = topic_records(checked, moment, price_topic.name, dead_letter_topic.name)
        publish_together(records, [price_topic, dead_letter_topic], run_id, moment)
        per_file = checked.groupBy("file").agg(
            F.count(F.lit(1)).alias("total"), F.count_if(F.col("error").isNotNull()).alias("failed")
        ).select(
            "file", "total", (F.col("total") - F.col("failed")).alias("sent"), "failed", F.lit(batch_id).alias("batch_id")
        )
        per_file.write.mode("overwrite").parquet(storage.join(summary_path, f"batch_id={batch_id}"))

    writer = files.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_response_landing(
    responses: DataFrame, bars_path: str, errors_path: str, checkpoint_root: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Flatten landed responses into daily bars, routing failures and malformed days aside."""
    bars = _start(response_bars(responses), bars_path, storage.join(checkpoint_root, "bars"), available_now)
    errors = _start(response_errors(responses), errors_path, storage.join(checkpoint_root, "errors"), available_now)
    return bars, errors
