"""Schemas of every dataset the pipeline reads or writes.

All columns are nullable: the inputs are dirty and the layers keep what they
are given until the silver filters decide.
"""

from pyspark.sql import types as T

# A topic record as Spark's Kafka source yields it (and as the file transport
# stores it).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The nine members of a price message, in the order the publisher writes them.
PRICE_MESSAGE = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("processed_at", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

BRONZE = T.StructType(
    PRICE_MESSAGE.fields + [T.StructField("kafka_timestamp", T.TimestampType())]
)

SILVER = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("processed_at", T.StringType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("daily_range", T.DoubleType()),
        T.StructField("price_change", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

GOLD = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("avg_close", T.DoubleType()),
        T.StructField("max_high", T.DoubleType()),
        T.StructField("min_low", T.DoubleType()),
        T.StructField("avg_volume", T.LongType()),
        T.StructField("net_price_change", T.DoubleType()),
        T.StructField("avg_daily_range", T.DoubleType()),
    ]
)

# The CSV bar history exactly as written: every cell is text.
CSV_TEXT = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("date", "open", "high", "low", "close", "volume", "symbol")
    ]
)

# The CSV bar history once typed, as the history merge reads and writes it.
HISTORY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("symbol", T.StringType()),
    ]
)

# A quote response landed in storage, one row per request.
API_RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The row the publisher sends to the price topic, before JSON encoding.
PUBLISHED = T.StructType(
    [T.StructField("partition", T.IntegerType())] + PRICE_MESSAGE.fields
)

# A dead letter: the rejected row's text, the reason and the rejection time.
SILVER_COLUMNS = [f.name for f in SILVER.fields]
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]
