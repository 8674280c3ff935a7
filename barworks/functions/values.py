"""Scalar column functions: number and date parsing, exact rounding, keys.

Prices are doubles in storage. Sums, means and differences are taken on
their shortest decimal text (Spark's double-to-decimal cast goes through that
text), so 10.375 rounds to 10.38 as a person would expect, whatever the binary
value and summation order. Rounding is half away from zero.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal used for exact price arithmetic: 38 digits, 18 after the point.
EXACT = T.DecimalType(38, 18)

# Plain decimal number text (what Python's float() accepts, minus underscores).
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A calendar day written yyyy-mm-dd.
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A day, alone or followed by a space or 'T' and a time.
DAY_AND_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$"

NAN_WORDS = ("nan", "+nan", "-nan")
POS_INF_WORDS = ("inf", "+inf", "infinity", "+infinity")
NEG_INF_WORDS = ("-inf", "-infinity")


def parse_number(text: Column) -> Column:
    """Numeric text to double; nan and inf in any case give NaN and infinity.

    Anything else (``1,204.50``, ``abc``, ``#N/A``, an empty cell) gives null.
    """
    t = F.trim(text)
    low = F.lower(t)
    return (
        F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))
        .when(low.isin(*NAN_WORDS), F.lit(float("nan")))
        .when(low.isin(*POS_INF_WORDS), F.lit(float("inf")))
        .when(low.isin(*NEG_INF_WORDS), F.lit(float("-inf")))
    )


def truncate_to_long(x: Column) -> Column:
    """Truncate a double toward zero; NaN, infinity and values past 64 bits give null."""
    return F.when(~F.isnan(x) & (x < 2.0**63), x.try_cast("long"))  # the cast turns 2^63 into the greatest long


def parse_day(text: Column) -> Column:
    """``yyyy-mm-dd`` text to a date; any other text, or an invalid day, gives null."""
    return F.when(text.rlike(DAY_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def parse_bar_date(text: Column) -> Column:
    """A bar's date text to a date: ``yyyy-mm-dd``, optionally followed by a time."""
    return F.when(
        text.rlike(DAY_AND_TIME_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    )


def month_key(date: Column) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(date, "yyyy-MM")


def exact(x: Column) -> Column:
    """A double as an exact decimal of its shortest text; null from 1e20 up and for NaN and infinity."""
    return x.try_cast(EXACT)


def round2(x: Column) -> Column:
    """Round a decimal half away from zero to 2 places and return a double."""
    return F.round(x, 2).cast("double")


def exact_difference(a: Column, b: Column, exact_arithmetic: bool = True) -> Column:
    """``a - b`` rounded half away from zero to 2 places.

    With ``exact_arithmetic=False`` the difference is taken on the doubles, as
    a plain floating-point job would. So are prices too large for the decimal.
    """
    if exact_arithmetic:
        finite = F.when(is_finite(a) & is_finite(b), F.round(a - b, 2))
        return F.coalesce(round2(F.try_subtract(exact(a), exact(b))), finite)
    return F.round(a - b, 2)


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != float("inf"))


def symbol_partition(symbol: Column, partitions: int = 4) -> Column:
    """Stable topic partition of a ticker: first 8 hex digits of MD5, modulo n.

    Unlike a per-process salted hash, this gives the same partition in every
    run and every engine.
    """
    first_word = F.conv(F.substring(F.md5(F.encode(symbol, "UTF-8")), 1, 8), 16, 10).cast("long")
    return F.pmod(first_word, F.lit(partitions)).cast("int")


def iso_utc(moment: _dt.datetime) -> str:
    """ISO-8601 UTC text of a moment, with microseconds unless it is a whole second."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    return moment.astimezone(_dt.timezone.utc).isoformat()


def epoch_micros(moment: _dt.datetime) -> int:
    """Microseconds from 1970 to a moment, in UTC unless it says otherwise."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    return (moment - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def timestamp_literal(moment: _dt.datetime) -> Column:
    """A UTC moment as a TIMESTAMP literal, independent of the session time zone."""
    return F.to_timestamp(F.lit(iso_utc(moment)))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
