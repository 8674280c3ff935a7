"""Bronze to silver: filter, parse dates, de-duplicate and enrich.

The silver rules, in the order a rejected message is reported:

1. ``missing_field``: a null (or NaN) in any of the ten bronze columns;
2. ``infinite_price``: an infinite open, high, low or close;
3. ``close_not_positive`` and 4. ``volume_not_positive``;
5. ``bad_date``: date text that is not ``yyyy-mm-dd`` (optionally followed by a
   time), unless undated bars are kept.

A negative open or a high below the low passes. Among the survivors one row
per ``(symbol, date)`` is kept: the greatest broker time, then the greatest
``processed_at`` text, then the greatest open, high, low, close and volume.
The choice is an aggregate (a max over an ordered struct), so duplicates
collapse map-side before the shuffle and a hot key never lands whole in one
task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import (
    exact_difference,
    is_finite,
    parse_bar_date,
    timestamp_literal,
    utc_now,
)

PRICES = ("open", "high", "low", "close")
NOT_NULL = ("date", "symbol", "open", "high", "low", "close", "volume", "processed_at", "source", "kafka_timestamp")

# Order in which versions of one bar compete; the greatest wins.
VERSION_ORDER = ("kafka_timestamp", "processed_at", "open", "high", "low", "close", "volume")

SILVER_KEYS = ("symbol", "date")


def reject_reason(keep_undated: bool = False, readable: Column | None = None) -> Column:
    """The first silver rule a bronze row fails, or null when it passes."""
    missing = F.lit(False)
    for name in NOT_NULL:
        missing = missing | F.col(name).isNull()
    for name in PRICES:
        missing = missing | F.isnan(F.col(name))
    infinite = F.lit(False)
    for name in PRICES:
        infinite = infinite | (F.abs(F.col(name)) == float("inf"))
    reason = F.when(missing, F.lit("missing_field"))
    if readable is not None:
        reason = F.when(~readable, F.lit("unreadable")).otherwise(reason)
    reason = (
        F.when(reason.isNotNull(), reason)
        .when(infinite, F.lit("infinite_price"))
        .when(F.col("close") <= 0, F.lit("close_not_positive"))
        .when(F.col("volume") <= 0, F.lit("volume_not_positive"))
    )
    if not keep_undated:
        reason = F.when(reason.isNotNull(), reason).when(
            parse_bar_date(F.col("date")).isNull(), F.lit("bad_date")
        )
    return reason


def candidates(bronze: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Bronze rows that pass every silver rule, with ``date`` parsed.

    Written as plain comparisons so the filter can reach a Parquet scan.
    """
    ok = F.lit(True)
    for name in NOT_NULL:
        ok = ok & F.col(name).isNotNull()
    for name in PRICES:
        ok = ok & is_finite(F.col(name))
    ok = ok & (F.col("close") > 0) & (F.col("volume") > 0)
    parsed = parse_bar_date(F.col("date"))
    if not keep_undated:
        ok = ok & parsed.isNotNull()
    return bronze.where(ok).withColumn("date", parsed)


def latest_versions(rows: DataFrame, keys=SILVER_KEYS, order=VERSION_ORDER) -> DataFrame:
    """One row per key: the version that is greatest in ``order``.

    ``rows`` must carry ``keys`` and ``order`` columns; the result has the same
    columns. Null keys form one group each value, as in SQL grouping.
    """
    others = [c for c in rows.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *others)]
    )


def enrich(bars: DataFrame, exact_arithmetic: bool = True, ingested_at: _dt.datetime | None = None) -> DataFrame:
    """Add ``daily_range``, ``price_change`` and ``ingested_at`` in silver column order."""
    moment = ingested_at or utc_now()
    return bars.select(
        "date",
        "symbol",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "processed_at",
        "kafka_timestamp",
        exact_difference(F.col("high"), F.col("low"), exact_arithmetic).alias("daily_range"),
        exact_difference(F.col("close"), F.col("open"), exact_arithmetic).alias("price_change"),
        timestamp_literal(moment).alias("ingested_at"),
    )


def silver_versions(bronze: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Valid candidates reduced to the columns silver keeps (no ``source``)."""
    return candidates(bronze, keep_undated).select(
        "date", "symbol", "open", "high", "low", "close", "volume", "processed_at", "kafka_timestamp"
    )


def broker_day(time: str) -> Column:
    """The UTC date of a moment, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def broker_time_within(start: _dt.datetime, end: _dt.datetime) -> Column:
    """Whether a row's broker time is from ``start`` up to, but not including, ``end``."""
    time = F.col("kafka_timestamp")
    return (time >= timestamp_literal(start)) & (time < timestamp_literal(end))


def build_silver(
    bronze: DataFrame,
    exact_arithmetic: bool = True,
    keep_undated: bool = False,
    ingested_at: _dt.datetime | None = None,
) -> DataFrame:
    """Clean, de-duplicate and enrich bronze into one bar per ``(symbol, date)``."""
    best = latest_versions(silver_versions(bronze, keep_undated))
    return enrich(best, exact_arithmetic, ingested_at)


def rejects(decoded: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Every message silver drops, with the first rule it fails.

    ``decoded`` comes from :func:`barworks.operators.messages.decode_prices`
    with ``partition`` and ``offset`` kept.
    """
    reason = reject_reason(keep_undated, readable=F.col("readable"))
    return decoded.select("partition", "offset", "symbol", "date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def reject_trend(decoded: DataFrame) -> DataFrame:
    """Messages that silver drops per reason and UTC broker day, beside all messages of that day."""
    reasons = decoded.select(broker_day("kafka_timestamp").alias("day"), reject_reason(readable=F.col("readable")).alias("reason"))
    counts = reasons.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("messages"))  # a few rows for each day
    total = F.sum("messages").over(Window.partitionBy("day"))
    return counts.withColumn("day_messages", total).where("reason is not null")


def versions_summary(bronze: DataFrame) -> DataFrame:
    """Per silver key: how many valid versions arrived and how their closes differ."""
    return (
        candidates(bronze)
        .groupBy("symbol", "date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("close").alias("distinct_closes"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
    )


def suspect_bars(silver: DataFrame) -> DataFrame:
    """Silver bars whose prices are inconsistent with each other."""
    flags = silver.select(
        "symbol",
        "date",
        (F.col("high") < F.col("low")).alias("high_below_low"),
        (F.col("open") < 0).alias("negative_open"),
        ((F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))).alias("open_outside"),
        ((F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))).alias("close_outside"),
    )
    return flags.where(
        F.col("high_below_low") | F.col("negative_open") | F.col("open_outside") | F.col("close_outside")
    )


LATEST_BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")


def latest_bar(silver: DataFrame) -> DataFrame:
    """Each ticker's bar on its most recent trading day."""
    best = F.max(F.struct(*LATEST_BAR_COLUMNS[1:])).alias("_b")
    return silver.groupBy("symbol").agg(best).select(
        "symbol", *[F.col(f"_b.{c}").alias(c) for c in LATEST_BAR_COLUMNS[1:]]
    )


def coverage(silver: DataFrame) -> DataFrame:
    """Per ticker: first and last day, bar count and months covered."""
    return silver.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.countDistinct(F.date_format("date", "yyyy-MM")).alias("months"),
    )
