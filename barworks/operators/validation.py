"""Validating CSV bar rows and shaping price messages and dead letters.

Every row gets the reason the publisher rejects it for, or null. The first
failing check is reported:

1. ``Missing field: <name>``: a required column is absent from the file, so
   every row fails;
2. ``Symbol must be string, got null``: the symbol cell is empty;
3. ``Data validation failed: <field>``: open, high, low or close, in that
   order, holds text that is not a number (``nan`` and ``inf`` are numbers;
   an empty price passes as null);
4. ``Data validation failed: volume``: volume is empty, not a number, NaN,
   infinite or past 64 bits once truncated toward zero.

A message that the broker refuses fails the publishing job.

``date`` is never checked. All of it is column expressions: no row passes
through Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_codec import encode_price_message
from ..functions.values import iso_utc, parse_number, symbol_partition, truncate_to_long

REQUIRED = ("symbol", "open", "high", "low", "close", "volume")
PRICES = ("open", "high", "low", "close")
TEXT_COLUMNS = ("date", "open", "high", "low", "close", "volume", "symbol")

PRICE_TOPIC = "daily_bars"
DEAD_LETTER_TOPIC = "daily_bars_dlq"
SOURCE_LABEL = "csv_file"
PARTITIONS = 4


def check_rows(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The seven text columns, typed values (``_open`` … ``_volume``) and ``error``.

    ``carry`` names further columns of ``rows`` to keep alongside.
    """
    present = set(rows.columns)
    missing = [name for name in REQUIRED if name not in present]
    base = rows.select(
        *[(F.col(c) if c in present else F.lit(None).cast("string")).cast("string").alias(c) for c in TEXT_COLUMNS],
        *carry,
    )
    typed = base.select(
        *TEXT_COLUMNS,
        *carry,
        *[parse_number(F.col(c)).alias(f"_{c}") for c in PRICES],
        truncate_to_long(parse_number(F.col("volume"))).alias("_volume"),
    )
    if missing:
        return typed.withColumn("error", F.lit(f"Missing field: {missing[0]}"))
    error = F.when(F.col("symbol").isNull(), F.lit("Symbol must be string, got null"))
    for name in PRICES:
        error = error.when(
            F.col(name).isNotNull() & F.col(f"_{name}").isNull(), F.lit(f"Data validation failed: {name}")
        )
    error = error.when(F.col("_volume").isNull(), F.lit("Data validation failed: volume"))
    return typed.withColumn("error", error)


def verdicts(rows: DataFrame) -> DataFrame:
    """Each row's original text and its rejection reason (null when it passes)."""
    return check_rows(rows).select(*TEXT_COLUMNS, "error")


def published_rows(checked: DataFrame, processed_at: _dt.datetime, partitions: int = PARTITIONS) -> DataFrame:
    """Passing rows as price messages: typed values, provenance and partition."""
    return checked.where(F.col("error").isNull()).select(
        symbol_partition(F.col("symbol"), partitions).alias("partition"),
        "date",
        "symbol",
        *[F.col(f"_{c}").alias(c) for c in PRICES],
        F.col("_volume").alias("volume"),
        F.lit(iso_utc(processed_at)).alias("processed_at"),
        F.lit(SOURCE_LABEL).alias("source"),
    )


def encode_messages(published: DataFrame) -> DataFrame:
    """Price messages as topic records: key (the ticker), JSON value and partition."""
    row = {c: F.col(c) for c in published.columns}
    return published.select(
        F.encode(F.col("symbol"), "UTF-8").alias("key"),
        encode_price_message(row).alias("value"),
        F.col("partition"),
    )


def dead_letters(checked: DataFrame, rejected_at: _dt.datetime) -> DataFrame:
    """Failing rows as read, with their reason and one rejection time."""
    return checked.where(F.col("error").isNotNull()).select(
        *TEXT_COLUMNS, "error", F.lit(iso_utc(rejected_at)).alias("timestamp")
    )


def encode_dead_letters(letters: DataFrame) -> DataFrame:
    """Dead letters as topic records: no key, JSON value, one partition."""
    value = F.to_json(F.struct(*[F.col(c) for c in letters.columns]), {"ignoreNullFields": "false"})
    return letters.select(
        F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"), F.lit(0).alias("partition")
    )


def topic_records(checked: DataFrame, moment: _dt.datetime, prices: str, letters: str, partitions: int = PARTITIONS) -> DataFrame:
    """Every checked row as a record of the topic that it goes to: passing rows to ``prices``, the others to ``letters``."""
    passed, stamp = F.col("error").isNull(), F.lit(iso_utc(moment))
    message = {"date": F.col("date"), "symbol": F.col("symbol"), **{c: F.col(f"_{c}") for c in (*PRICES, "volume")},
               "processed_at": stamp, "source": F.lit(SOURCE_LABEL)}
    letter = F.to_json(F.struct(*TEXT_COLUMNS, "error", stamp.alias("timestamp")), {"ignoreNullFields": "false"})
    return checked.select(
        F.when(passed, F.lit(prices)).otherwise(F.lit(letters)).alias("topic"),
        F.when(passed, F.encode("symbol", "UTF-8")).alias("key"),
        F.when(passed, encode_price_message(message)).otherwise(F.encode(letter, "UTF-8")).alias("value"),
        F.when(passed, symbol_partition(F.col("symbol"), partitions)).otherwise(0).alias("partition"),
    )


def summary(checked: DataFrame, topic: str = PRICE_TOPIC) -> DataFrame:
    """One row: rows read, sent and rejected. ``total = sent + failed`` always."""
    counts = checked.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("error").isNotNull()).alias("failed")
    )
    return counts.select(
        F.lit(topic).alias("topic"),
        F.col("total").cast("long"),
        (F.col("total") - F.col("failed")).cast("long").alias("sent"),
        F.col("failed").cast("long"),
    )


def symbol_partitions(rows: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Each distinct ticker text, its stable partition and its row count."""
    return (
        rows.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("symbol", symbol_partition(F.col("symbol"), partitions).alias("partition"), "rows")
    )
