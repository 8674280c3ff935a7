import datetime as dt
import json
import math
import os

import pytest

from barworks.operators.cleaning import broker_time_within, build_silver, latest_bar
from barworks.operators.messages import to_bronze
from barworks.plans import jobs
from barworks.schemas import BRONZE, SILVER, TOPIC_RECORD
from barworks.sources.files import Tables
from barworks.sources.layers import read_layer
from barworks.sources.topics import FileTopic
from barworks.streaming.ingest import run
from fixtures import message, topic_rows
from pyspark.sql import functions as F

SILVER_OUT = [c for c in SILVER.fieldNames() if c != "ingested_at"]


def _split_topic(spark, data_root, topic: FileTopic, pieces: int):
    """Land the sf0.001 price topic as `pieces` runs, by offset."""
    records = Tables(spark, os.path.join(data_root, "sf0.001")).price_messages()
    records = records.withColumn("_piece", F.col("offset") % pieces)
    for i in range(pieces):
        path = os.path.join(topic.root, f"run=piece-{i}")
        records.where(F.col("_piece") == i).select(*TOPIC_RECORD.fieldNames()).write.parquet(path)
        yield i


def _plain(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x


def rows(df, cols):
    return sorted((tuple(_plain(x) for x in r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_bronze_resumes_without_loss_or_repeats(spark, data_root, workdir):
    topic = FileTopic("daily_bars", os.path.join(workdir, "topic"))
    bronze, ck = os.path.join(workdir, "bronze"), os.path.join(workdir, "ck")
    pieces = _split_topic(spark, data_root, topic, 3)
    next(pieces)
    jobs.job_bronze(spark, topic, bronze, ck)
    first = read_layer(spark, bronze, BRONZE).count()
    jobs.job_bronze(spark, topic, bronze, ck)
    assert read_layer(spark, bronze, BRONZE).count() == first  # nothing new, nothing added
    list(pieces)
    jobs.job_bronze(spark, topic, bronze, ck)
    total = topic.read(spark).count()
    assert read_layer(spark, bronze, BRONZE).count() == total
    want = rows(to_bronze(topic.read(spark)), BRONZE.fieldNames())
    assert rows(read_layer(spark, bronze, BRONZE), BRONZE.fieldNames()) == want


def test_hourly_counts_across_batches_include_late_messages(spark, workdir):
    import datetime as dt

    from barworks.streaming import counts as SC
    from fixtures import message, topic_rows

    topic = FileTopic("daily_bars", os.path.join(workdir, "topic"))
    table, ck = os.path.join(workdir, "counts"), os.path.join(workdir, "ck")
    t0 = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    first = topic_rows(spark, [message(), message(close=0.0), message(symbol="BBB")], start=t0)
    first.write.parquet(os.path.join(topic.root, "run=a"))
    run(SC.start_hourly_message_counts(topic.read_stream(spark), table, ck))
    # a later batch: newer messages and one twelve days late for the first hour
    late = topic_rows(spark, [message(), message()], start=t0 + dt.timedelta(days=12))
    late = late.union(topic_rows(spark, [message(close=1.0)], start=t0 + dt.timedelta(minutes=5)))
    late.write.parquet(os.path.join(topic.root, "run=b"))
    run(SC.start_hourly_message_counts(topic.read_stream(spark), table, ck))
    got = {(r.symbol, r.hour_start.isoformat()): (r.messages, r.valid) for r in SC.read_hourly_message_counts(spark, table).collect()}
    assert got[("AAA", "2026-03-01T10:00:00")] == (3, 2)
    assert got[("BBB", "2026-03-01T10:00:00")] == (1, 1)
    assert got[("AAA", "2026-03-13T10:00:00")] == (2, 2)
    assert len(got) == 3


    # a stream that starts afresh counts each message once more, in place of the earlier counts
    run(SC.start_hourly_message_counts(topic.read_stream(spark), table, os.path.join(workdir, "new-ck")))
    assert sum(r.messages for r in SC.read_hourly_message_counts(spark, table).collect()) == 6


def test_bronze_counts_every_micro_batch(spark, data_root, workdir):
    from barworks.sources import topics

    topic = FileTopic("daily_bars", os.path.join(workdir, "topic"))
    list(_split_topic(spark, data_root, topic, 3))
    limit = topics.MAX_FILES_PER_TRIGGER
    topics.MAX_FILES_PER_TRIGGER = 1  # one file per micro-batch
    try:
        report = jobs.job_bronze(spark, topic, os.path.join(workdir, "bronze"), os.path.join(workdir, "ck"))
    finally:
        topics.MAX_FILES_PER_TRIGGER = limit
    assert report.counts["added"] == topic.read(spark).count()


def test_csv_landings_share_a_topic_and_keep_their_headers(spark, workdir):
    """Two folders publish to one topic; one of them holds files with columns in another order."""
    from barworks.sources.layers import exists
    from barworks.streaming.landing import start_csv_publisher

    topic, letters = (FileTopic(n, os.path.join(workdir, n)) for n in ("daily_bars", "daily_bars_dlq"))
    files = {
        "a/1.csv": "date,open,high,low,close,volume,symbol\n2024-01-02,1,4,0.5,2,100,AAA\n,x,1,1,1,1,AAA\n",
        "a/2.csv": "symbol,close,open,high,low,volume,date\nBBB,2,1,4,0.5,100,2024-01-02\n",
        "b/1.csv": "date,open,high,low,close,volume,symbol\n2024-01-02,1,4,0.5,2,100,CCC\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(workdir, "in", name)), exist_ok=True)
        with open(os.path.join(workdir, "in", name), "w") as f:
            f.write(text)
    summaries = []
    for folder in ("a", "b"):
        summary = os.path.join(workdir, f"summary-{folder}")
        run(start_csv_publisher(spark, os.path.join(workdir, "in", folder), topic, letters, summary, os.path.join(workdir, f"ck-{folder}")))
        assert exists(spark, summary)
        summaries += [(folder + r.file[-6:], r.total, r.sent, r.failed) for r in spark.read.parquet(summary).collect()]
    sent = sorted((json.loads(r.value) for r in topic.read(spark).collect()), key=lambda m: m["symbol"])
    assert [(m["symbol"], m["open"], m["close"]) for m in sent] == [(s, 1.0, 2.0) for s in ("AAA", "BBB", "CCC")]
    assert letters.read(spark).count() == 1
    assert sorted(summaries) == [("a/1.csv", 2, 1, 1), ("a/2.csv", 1, 1, 0), ("b/1.csv", 1, 1, 0)]


def test_readers_see_no_unfinished_publish(spark, workdir):
    """A publish that stops half-way, made up with a task that fails, and its retry."""
    from fixtures import message, topic_rows

    topic = FileTopic("daily_bars", os.path.join(workdir, "topic"))
    records = topic_rows(spark, [message(symbol=s) for s in ("AAA", "BBB", "CCC")]).select("key", "value", "partition")
    broken = records.repartition(3).withColumn("partition", F.when(F.col("value").contains(b"BBB"), F.raise_error(F.lit("stop"))).otherwise(0))
    with pytest.raises(Exception):
        topic.publish(broken, "r")
    assert topic.read(spark).count() == 0
    assert topic.publish(records, "r") and not topic.publish(records, "r")
    assert topic.read(spark).count() == 3
