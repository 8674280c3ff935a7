"""Health checks over a topic's records: repeats, order, ticker text and keys.

Each check is an aggregate or a key join, never a per-row Python loop, and
none of them groups a whole topic partition into one task: a topic partition
can hold a large share of all messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import strip_space
from .messages import decode_prices, readable, with_parsed_payload

# Offsets per block when order is checked block by block (see out_of_order).
OFFSET_BLOCK = 1 << 18


def exact_duplicates(records: DataFrame) -> DataFrame:
    """Messages whose payload repeats an earlier one byte for byte.

    Payloads are grouped by their SHA-256 digest with a partial aggregate, so a
    payload repeated millions of times collapses before the shuffle; only
    payloads seen more than once are joined back.
    """
    hashed = records.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.sha2(F.col("value"), 256).alias("_digest")
    )
    first = (
        hashed.groupBy("_digest")
        .agg(F.min(F.struct("partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    joined = hashed.join(first, "_digest")
    return joined.where(
        (F.col("partition") != F.col("_first.partition")) | (F.col("offset") != F.col("_first.offset"))
    ).select(
        "partition",
        "offset",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )


def out_of_order(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose broker time is behind a message at a lower offset in their partition.

    A running maximum over a whole topic partition would put it in one task.
    Instead offsets are cut into blocks: each block's maximum time is an
    aggregate, the maximum of all earlier blocks comes from a window over
    those per-block rows (a small table), and the running maximum is then
    taken inside each block only.
    """
    rows = records.select("partition", "offset", "timestamp", F.floor(F.col("offset") / block).alias("_block"))
    per_block = rows.groupBy("partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("partition", "_block", F.max("_block_max").over(earlier).alias("_carry"))
    inside = Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    ahead = rows.join(carried, ["partition", "_block"]).select(
        "partition",
        "offset",
        "timestamp",
        F.greatest(F.col("_carry"), F.max("timestamp").over(inside)).alias("_ahead"),
    )
    behind = F.unix_micros(F.col("_ahead")) - F.unix_micros(F.col("timestamp"))
    return ahead.where(F.col("timestamp") < F.col("_ahead")).select(
        "partition", "offset", "timestamp", (behind / F.lit(1_000_000.0)).alias("behind_seconds")
    )


def symbol_text_variants(records: DataFrame) -> DataFrame:
    """Ticker texts that differ from another only by case or surrounding white space."""
    decoded = decode_prices(records)
    per_text = (
        decoded.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("messages"))
        .withColumn("normalized", F.upper(strip_space(F.col("symbol"))))
    )
    shared = per_text.groupBy("normalized").agg(F.count(F.lit(1)).alias("_texts")).where(F.col("_texts") > 1)
    return per_text.join(shared, "normalized", "left_semi").select("symbol", "normalized", "messages")


def key_symbol_mismatch(records: DataFrame) -> DataFrame:
    """Messages with a record key that differs from the payload's ticker (or no ticker)."""
    decoded = decode_prices(records, keep=("partition", "offset", "key"))
    key_text = F.decode(F.col("key"), "UTF-8")
    return decoded.where(
        F.col("key").isNotNull() & (F.col("symbol").isNull() | (key_text != F.col("symbol")))
    ).select("partition", "offset", key_text.alias("key_text"), "symbol")


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset and time span, unreadable payloads."""
    parsed = with_parsed_payload(records, fields=("symbol",))
    return parsed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count_if(~readable(parsed)).alias("unreadable"),
    )
