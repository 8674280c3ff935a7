"""Decoding topic records: bronze rows and the monitors' views.

All functions here are stateless projections, so they run unchanged on a
batch read of a topic or on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_codec as J
from ..schemas import BRONZE_COLUMNS

_PARSED = "_payload"


def with_parsed_payload(records: DataFrame, fields=J.PRICE_FIELDS) -> DataFrame:
    """Add the payload parsed once into a struct of typed-as-written members."""
    text = F.col("value").cast("string")
    return records.withColumn(_PARSED, J.parse_members(text, fields))


def readable(records_with_payload: DataFrame) -> Column:
    """True when the payload is a JSON object (not null, not truncated)."""
    return F.col(_PARSED).isNotNull()


def decode_prices(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic records to the nine typed message columns, plus ``kafka_timestamp``.

    ``keep`` names record columns to carry along (e.g. ``partition``, ``offset``).
    A null or invalid payload gives nine nulls; the row is never dropped.
    """
    parsed = with_parsed_payload(records)
    members = J.decode_price_members(F.col(_PARSED))
    return once(parsed, [
        *members,
        F.col("timestamp").alias("kafka_timestamp"),
        *[F.col(c) for c in keep],
        readable(parsed).alias("readable"),
    ])


def once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Project ``columns`` so that each is computed once per row.

    The projection is emitted through ``inline`` of a one-element array. The
    optimizer pushes later filters through a plain projection by copying its
    expressions into the filter, which would parse the payload again for
    every field a filter reads; it does not push them through a generator.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def to_bronze(records: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Bronze rows: decoded message and broker time; ``keep_raw`` adds the payload bytes."""
    keep = ("value",) if keep_raw else ()
    decoded = decode_prices(records, keep=keep)
    return decoded.select(*BRONZE_COLUMNS, *keep)


def price_monitor_view(records: DataFrame) -> DataFrame:
    """Symbol, close and volume of every price message, bad ones as nulls."""
    parsed = with_parsed_payload(records, fields=("symbol", "close", "volume"))
    p = F.col(_PARSED)
    return once(parsed, [
        F.col("partition"),
        F.col("offset"),
        J.json_text(p["symbol"]).alias("symbol"),
        J.json_number(p["close"]).alias("close"),
        J.json_whole(p["volume"]).alias("volume"),
    ])


def dead_letter_fields(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Symbol, reason and rejection time of each dead letter.

    ``symbol`` and ``error`` are taken only when they are JSON strings, so a
    ``NaN`` symbol reads as null.
    """
    parsed = with_parsed_payload(records, fields=("symbol", "error", "timestamp"))
    p = F.col(_PARSED)
    return once(parsed, [
        *[F.col(c) for c in keep],
        J.json_text(p["symbol"]).alias("symbol"),
        J.json_text(p["error"]).alias("error"),
        J.json_text(p["timestamp"]).try_cast("timestamp").alias("rejected_at"),
    ])


def reason_kind(error: Column) -> Column:
    """Kind of a dead-letter reason, from the prefix of its text."""
    return (
        F.when(error.isNull(), F.lit("unreadable"))
        .when(error.startswith("Missing field"), F.lit("missing_field"))
        .when(error.startswith("Symbol must be string"), F.lit("symbol_type"))
        .when(error.startswith("Data validation failed"), F.lit("validation"))
        .otherwise(F.lit("other"))
    )


def dead_letter_kinds(records: DataFrame) -> DataFrame:
    """Dead letters with the kind of their reason and their broker time."""
    fields = dead_letter_fields(records, keep=("partition", "offset", "timestamp"))
    return fields.withColumn("kind", reason_kind(F.col("error")))


def dead_letter_input_text(records: DataFrame) -> DataFrame:
    """The rejected CSV row held in each dead letter, every field back as text.

    Numbers come back as written (``NaN`` included); ``symbol`` only when it
    was a JSON string, as the publisher requires.
    """
    names = ("date", "open", "high", "low", "close", "volume", "symbol", "error")
    parsed = with_parsed_payload(records, fields=names)
    p = F.col(_PARSED)
    cols = [
        (J.json_text(p[n]) if n in ("symbol", "error") else J.json_scalar_text(p[n])).alias(n)
        for n in names
    ]
    return once(parsed, [F.col("partition"), F.col("offset"), *cols])
