"""Quote responses and the CSV bar history: flatten, type and merge.

A landed response body holds ``"Time Series (Daily)"``, an object from a
``yyyy-mm-dd`` day to an object of five fields. The fields are read by
position (open, high, low, close, volume) whatever their labels. Responses are
exploded into days with ``explode`` over a map; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_codec import json_text, parse_object
from ..functions.values import parse_day, parse_number
from ..schemas import HISTORY_COLUMNS
from .cleaning import latest_versions
from .messages import once

SERIES = "Time Series (Daily)"
FIELDS = ("open", "high", "low", "close", "volume")
UNKNOWN_ERROR = "Unknown error"

_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField(SERIES, T.MapType(T.StringType(), T.StringType())),
        T.StructField("Note", T.VariantType()),
    ]
)
_DAY_SCHEMA = T.MapType(T.StringType(), T.StringType())


def _last_of_each_day(series: Column) -> Column:
    """The entries of a series, of a day named twice the last, as JSON readers take it."""
    entries, days = F.map_entries(series), F.map_keys(series)

    def is_last(entry, i):
        later = F.slice(days, i + 2, F.size(days))
        return ~F.array_contains(later, entry["key"])

    return F.when(F.size(F.array_distinct(days)) == F.size(days), entries).otherwise(F.filter(entries, is_last))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Responses with their series (day and raw day object) and failure reason, each body parsed once."""
    parsed = responses.withColumn("_r", parse_object(F.col("body"), _RESPONSE_SCHEMA))
    series = F.col("_r").getField(SERIES)
    found = once(parsed, [F.col("response_id"), F.col("symbol"), F.col("fetched_at"), series.alias("series"),
                          json_text(F.col("_r")["Note"]).alias("note")])
    return found.select(
        "response_id",
        "symbol",
        "fetched_at",
        _last_of_each_day(F.col("series")).alias("series"),
        F.when(F.col("series").isNull(), F.coalesce("note", F.lit(UNKNOWN_ERROR))).alias("failure"),
    )


def response_days(responses: DataFrame) -> DataFrame:
    """One row per day of every series, with its numbers and what is wrong, if anything.

    A response without a series gives one row, with a null ``day`` and the reason as ``problem``.
    """
    parsed = parse_responses(responses)
    days = parsed.select("response_id", "symbol", "fetched_at", "failure", F.explode_outer("series").alias("entry"))
    read = once(days, [
        *[F.col(c) for c in ("response_id", "symbol", "fetched_at", "failure")],
        F.col("entry.key").alias("day"),
        F.map_values(F.from_json(F.col("entry.value"), _DAY_SCHEMA)).alias("values"),
    ]).where("day is not null or failure is not null")  # an empty series has no days
    numbers = [parse_number(F.get("values", F.lit(i))).alias(name) for i, name in enumerate(FIELDS)]
    typed = once(read, [
        *[F.col(c) for c in ("response_id", "symbol", "fetched_at", "failure", "day")],
        parse_day(F.col("day")).alias("date"), F.size("values").alias("fields"), *numbers,
    ])
    a_null = F.lit(False)
    for name in FIELDS:
        a_null = a_null | F.col(name).isNull()
    problem = (
        F.when(F.col("failure").isNotNull(), F.col("failure"))
        .when(F.col("date").isNull(), F.lit("day is not a valid yyyy-mm-dd date"))
        .when(F.coalesce("fields", F.lit(-1)) < 0, F.lit("day is not an object"))
        .when(F.col("fields") != 5, F.format_string("expected 5 fields, found %d", F.col("fields")))
        .when(a_null, F.lit("a field is not a number"))
    )
    return typed.select("response_id", "symbol", "fetched_at", "day", "date", *FIELDS, problem.alias("problem"))


def bars_of(days: DataFrame) -> DataFrame:
    """The well-formed days as bars, tagged with the requested symbol."""
    return days.where(F.col("problem").isNull()).select("response_id", "symbol", "fetched_at", "date", *FIELDS)


def errors_of(days: DataFrame) -> DataFrame:
    """Responses without a series and malformed days, with the reason."""
    return days.where(F.col("problem").isNotNull()).select("response_id", "symbol", "day", F.col("problem").alias("error"))


def response_bars(responses: DataFrame) -> DataFrame:
    """One bar per well-formed day of every usable response, tagged with the requested symbol."""
    return bars_of(response_days(responses))


def response_errors(responses: DataFrame) -> DataFrame:
    """Responses without a series (with the reason) and the malformed days of the others."""
    return errors_of(response_days(responses))


def latest_response_bars(bars: DataFrame) -> DataFrame:
    """One bar per ``(symbol, date)`` from responses alone: latest fetch, then highest id."""
    best = latest_versions(
        bars.select("symbol", "date", "fetched_at", "response_id", *FIELDS),
        keys=("symbol", "date"),
        order=("fetched_at", "response_id", *FIELDS),
    )
    return best.select("symbol", "date", *FIELDS, "response_id")


def response_coverage(responses: DataFrame) -> DataFrame:
    """Per requested ticker: responses landed, usable ones and the days they cover.

    Each response first gives one row for each of its days, so a date that many
    responses hold is told apart once per ticker.
    """
    days = response_days(responses.select("response_id", "symbol", "fetched_at", "body"))
    failed = F.when(F.col("day").isNull(), F.lit(1)).otherwise(0)
    dates = days.groupBy("symbol", F.when(F.col("problem").isNull(), F.col("date")).alias("date")).agg(
        F.sum(failed).alias("failed")
    )
    covered = dates.groupBy("symbol").agg(
        F.sum("failed").alias("failed"), F.count("date").alias("days"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )
    landed = responses.groupBy("symbol").agg(F.count(F.lit(1)).alias("responses"), F.max("fetched_at").alias("last_fetched_at"))
    joined = landed.alias("l").join(covered.alias("c"), F.col("l.symbol").eqNullSafe(F.col("c.symbol")), "left")
    none = F.coalesce("failed", F.lit(0))
    return joined.select(
        "l.symbol", "responses", (F.col("responses") - none).alias("usable"), none.alias("failed"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"), "first_date", "last_date", "last_fetched_at",
    )


def typed_history(text_rows: DataFrame) -> DataFrame:
    """The CSV history's text typed: ``yyyy-mm-dd`` dates, numbers as doubles.

    Text that does not convert gives null; no row is dropped.
    """
    return text_rows.select(
        parse_day(F.col("date")).alias("date"),
        *[parse_number(F.col(c)).alias(c) for c in FIELDS],
        F.col("symbol").cast("string").alias("symbol"),
    )


def merge_history(history: DataFrame, new_bars: DataFrame, keys=("symbol", "date")) -> DataFrame:
    """Upsert new bars into the history: one row per key, new bars replacing old.

    Among new bars the latest ``fetched_at`` wins, then the highest
    ``response_id``. With the default keys, rows whose symbol or date is null
    are kept as they are; with other keys a null is one key value.
    """
    old = history.select(
        *HISTORY_COLUMNS,
        F.lit(0).alias("_new"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("long").alias("response_id"),
    )
    new = new_bars.select(*HISTORY_COLUMNS, F.lit(1).alias("_new"), "fetched_at", "response_id")
    rows = old.unionByName(new)
    order = ("_new", "fetched_at", "response_id", *FIELDS)
    if tuple(keys) == ("symbol", "date"):
        has_key = F.col("symbol").isNotNull() & F.col("date").isNotNull()
        merged = latest_versions(rows.where(has_key), keys=keys, order=order)
        kept = rows.where(~has_key)
        return merged.select(*HISTORY_COLUMNS).unionByName(kept.select(*HISTORY_COLUMNS))
    return latest_versions(rows, keys=keys, order=order).select(*HISTORY_COLUMNS)
