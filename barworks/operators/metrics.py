"""Silver to gold: monthly metrics per symbol.

One hash aggregate computes all six measures in a single pass, with partial
aggregation before the shuffle on ``(symbol, month)``. By default sums and
means are exact on the prices' decimal text and rounded half away from zero (as
doubles for prices too large for a decimal);
``exact_arithmetic=False`` gives the plain floating-point result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import exact, is_finite, month_key, round2

GOLD_KEYS = ("symbol", "month")


def _exactly(name: str, exact_aggregate, aggregate):
    """An aggregate over finite values as decimals, or as doubles where one of them or the result is too large."""
    x = F.col(name)
    finite = F.when(is_finite(x), x)
    found = F.when(F.count(exact(x)) == F.count(finite), exact_aggregate(exact(x)))
    return F.coalesce(round2(found), F.round(aggregate(finite), 2))


def _extreme(x):
    return F.when(is_finite(x), F.round(x, 2))


def _measures(exact_arithmetic: bool):
    if exact_arithmetic:
        return [
            _exactly("close", F.try_avg, F.avg).alias("avg_close"),
            _extreme(F.max("high")).alias("max_high"),
            _extreme(F.min("low")).alias("min_low"),
            F.round(F.avg(F.col("volume").cast(T.DecimalType(38, 0))), 0).cast("long").alias("avg_volume"),
            _exactly("price_change", F.try_sum, F.sum).alias("net_price_change"),
            _exactly("daily_range", F.try_avg, F.avg).alias("avg_daily_range"),
        ]
    return [
        F.round(F.avg("close"), 2).alias("avg_close"),
        F.round(F.max("high"), 2).alias("max_high"),
        F.round(F.min("low"), 2).alias("min_low"),
        F.round(F.avg("volume"), 0).cast("long").alias("avg_volume"),
        F.round(F.sum("price_change"), 2).alias("net_price_change"),
        F.round(F.avg("daily_range"), 2).alias("avg_daily_range"),
    ]


def monthly_metrics(silver: DataFrame, exact_arithmetic: bool = True) -> DataFrame:
    """One row per ``(symbol, month)`` with bars; months without bars give no row."""
    return (
        silver.select("symbol", month_key(F.col("date")).alias("month"), "close", "high", "low", "volume",
                      "price_change", "daily_range")
        .groupBy(*GOLD_KEYS)
        .agg(*_measures(exact_arithmetic))
    )


def sort_monthly(gold: DataFrame) -> DataFrame:
    """Gold in symbol, then month order, ascending with nulls first."""
    return gold.orderBy(F.col("symbol").asc_nulls_first(), F.col("month").asc_nulls_first())


def first_rows(gold: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` gold rows in symbol and month order, numbered from 1.

    The limit is taken as a distributed top-k; only ``n`` rows are numbered.
    """
    top = sort_monthly(gold).limit(n)
    order = Window.orderBy(F.col("symbol").asc_nulls_first(), F.col("month").asc_nulls_first())
    return top.select(F.row_number().over(order).cast("int").alias("position"), *gold.columns)
