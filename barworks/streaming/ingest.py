"""Streaming queries over the topics: bronze ingestion and the monitors.

Every query keeps its own checkpoint, so a stop and restart resumes where it
left off with no record lost or written twice (file sinks commit through
their metadata log). ``available_now=True`` processes whatever has arrived,
then stops; ``False`` runs continuously.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from ..operators.cleaning import rejects
from ..operators.messages import decode_prices, price_monitor_view, dead_letter_fields, to_bronze


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool, name: str | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to finish (an available-now query stops by itself)."""
    query.awaitTermination()
    return query


class InputRows(StreamingQueryListener):
    """Counts the rows each streaming query read, over all of its micro-batches.

    A query's own ``recentProgress`` keeps only the latest updates, so a long
    catch-up would be under-counted; a listener sees every batch.
    """

    def __init__(self):
        self._rows: dict[str, dict[int, int]] = {}
        self._lock = threading.Lock()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        with self._lock:
            self._rows.setdefault(str(p.id), {})[p.batchId] = p.numInputRows

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def total(self, query: StreamingQuery, timeout: float = 60.0) -> int:
        """Rows read by a finished query, once its last batch with data has been reported here.

        Batches without data may be reported as idle instead, so only the last
        batch that read rows is waited for.
        """
        with_data = [p["batchId"] for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if not with_data:
            return 0
        last = max(with_data)
        deadline = time.monotonic() + timeout
        while True:
            with self._lock:
                seen = self._rows.get(str(query.id), {})
                if last in seen:
                    return sum(seen.values())
            if time.monotonic() > deadline:
                raise TimeoutError("progress of the streaming query was not delivered")
            time.sleep(0.05)


def run_counting(spark: SparkSession, start) -> tuple[StreamingQuery, int]:
    """Start a query with ``start()``, wait for it, and return it with the rows it read."""
    listener = InputRows()
    spark.streams.addListener(listener)
    try:
        query = run(start())
        return query, listener.total(query)
    finally:
        spark.streams.removeListener(listener)


def start_bronze(
    records: DataFrame, bronze_path: str, checkpoint: str, keep_raw: bool = False, available_now: bool = True
) -> StreamingQuery:
    """Append decoded price messages with their broker time to unpartitioned Parquet."""
    return _start(to_bronze(records, keep_raw=keep_raw), bronze_path, checkpoint, available_now)


def start_price_monitor(records: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Report symbol, close and volume of every price message; bad payloads give nulls."""
    return _start(price_monitor_view(records), out_path, checkpoint, available_now)


def start_dead_letter_monitor(records: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Report the symbol and reason of every dead letter."""
    view = dead_letter_fields(records).select("partition", "offset", "symbol", "error")
    return _start(view, out_path, checkpoint, available_now)


def start_invalid_price_monitor(records: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Report each price message silver will drop, with its first failing rule."""
    decoded = decode_prices(records, keep=("partition", "offset"))
    return _start(rejects(decoded), out_path, checkpoint, available_now)
