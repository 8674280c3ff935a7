"""DuckDB SQL stating what the queries return, used to check them.

The statements read the input tables registered as views under their names
(``price_messages``, ``dead_letters``, ``bar_csv``, ``api_responses``). They are
written independently of the Spark code: decoding by JSON type, a
``row_number`` for de-duplication, and integer arithmetic for the exact
half-away-from-zero rounding of means and sums.
"""

from __future__ import annotations

# Price topic decoded into bronze columns, keeping record identity.
BRONZE_CTE = r"""
msg AS (
    SELECT "partition", "offset", "timestamp" AS kafka_timestamp, "key", "value",
           CASE WHEN "value" IS NOT NULL AND json_valid(decode("value")) THEN decode("value")::JSON END AS j
    FROM price_messages
),
bronze AS (
    SELECT "partition", "offset", "key", kafka_timestamp,
           coalesce(json_type(j) = 'OBJECT', false) AS readable,
           CASE WHEN json_type(j, '$.date') = 'VARCHAR' THEN j->>'$.date' END AS date,
           CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN j->>'$.symbol' END AS symbol,
           CASE WHEN json_type(j, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j->>'$.open')::DOUBLE END AS open,
           CASE WHEN json_type(j, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j->>'$.high')::DOUBLE END AS high,
           CASE WHEN json_type(j, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j->>'$.low')::DOUBLE END AS low,
           CASE WHEN json_type(j, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j->>'$.close')::DOUBLE END AS close,
           CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.volume' AS BIGINT) END AS volume,
           CASE WHEN json_type(j, '$.processed_at') = 'VARCHAR' THEN j->>'$.processed_at' END AS processed_at,
           CASE WHEN json_type(j, '$.source') = 'VARCHAR' THEN j->>'$.source' END AS source
    FROM msg
)"""

# Bronze rows passing every silver rule, with the parsed day.
CANDIDATES_CTE = r"""
checked AS (
    SELECT *,
           CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$')
                THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS day
    FROM bronze
),
candidates AS (
    SELECT * FROM checked
    WHERE date IS NOT NULL AND symbol IS NOT NULL AND processed_at IS NOT NULL AND source IS NOT NULL
      AND kafka_timestamp IS NOT NULL AND volume IS NOT NULL
      AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
      AND close > 0 AND volume > 0 AND day IS NOT NULL
)"""

# One bar per (symbol, day): latest broker time, processed_at text, then values.
SILVER_CTE = r"""
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, day
        ORDER BY kafka_timestamp DESC, processed_at DESC, open DESC, high DESC, low DESC, close DESC, volume DESC
    ) AS rn
    FROM candidates
),
silver AS (
    SELECT day AS date, symbol, open, high, low, close, volume, processed_at, kafka_timestamp,
           round(high::VARCHAR::DECIMAL(38, 18) - low::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS daily_range,
           round(close::VARCHAR::DECIMAL(38, 18) - open::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS price_change
    FROM ranked WHERE rn = 1
)"""


def _scaled(x: str) -> str:
    """A double as an exact integer count of 1e-10 units."""
    return f"CAST({x}::VARCHAR::DECIMAL(38, 10) * 10000000000 AS HUGEINT)"


def _cents(total: str, n: str) -> str:
    """round_half_away(total / n) in hundredths, as a double; ``total`` in 1e-10 units."""
    return (
        f"(sign({total}) * ((2 * abs({total}) + ({n}) * 100000000) // (2 * ({n}) * 100000000)))::DOUBLE / 100"
    )


GOLD_SELECT = f"""
SELECT symbol, strftime(date, '%Y-%m') AS month,
       {_cents(f"sum({_scaled('close')})", "count(*)")} AS avg_close,
       {_cents(_scaled('max(high)'), "1")} AS max_high,
       {_cents(_scaled('min(low)'), "1")} AS min_low,
       ((2 * sum(volume)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT AS avg_volume,
       {_cents(f"sum({_scaled('price_change')})", "1")} AS net_price_change,
       {_cents(f"sum({_scaled('daily_range')})", "count(*)")} AS avg_daily_range
FROM silver
GROUP BY symbol, strftime(date, '%Y-%m')"""

MONTHLY_METRICS_SQL = f"WITH {BRONZE_CTE},{CANDIDATES_CTE},{SILVER_CTE}{GOLD_SELECT}"

SILVER_SQL = f"""WITH {BRONZE_CTE},{CANDIDATES_CTE},{SILVER_CTE}
SELECT date, symbol, open, high, low, close, volume, processed_at, kafka_timestamp, daily_range, price_change
FROM silver"""

BRONZE_SQL = f"""WITH {BRONZE_CTE}
SELECT date, symbol, open, high, low, close, volume, processed_at, source, kafka_timestamp FROM bronze"""

PRICE_MONITOR_SQL = f"""WITH {BRONZE_CTE}
SELECT "partition", "offset", symbol, close, volume FROM bronze"""

SILVER_REJECTS_SQL = f"""WITH {BRONZE_CTE},
reasons AS (
    SELECT "partition", "offset", symbol, date,
           CASE
             WHEN NOT readable THEN 'unreadable'
             WHEN date IS NULL OR symbol IS NULL OR processed_at IS NULL OR source IS NULL
                  OR kafka_timestamp IS NULL OR volume IS NULL
                  OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                  OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) THEN 'missing_field'
             WHEN isinf(open) OR isinf(high) OR isinf(low) OR isinf(close) THEN 'infinite_price'
             WHEN close <= 0 THEN 'close_not_positive'
             WHEN volume <= 0 THEN 'volume_not_positive'
             WHEN NOT coalesce(regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?$')
                  AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
           END AS reason
    FROM bronze
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

BAR_VERSIONS_SQL = f"""WITH {BRONZE_CTE},{CANDIDATES_CTE}
SELECT symbol, day AS date, count(*) AS versions, count(DISTINCT close) AS distinct_closes,
       min(close) AS min_close, max(close) AS max_close
FROM candidates GROUP BY symbol, day"""

LATEST_BAR_SQL = f"""WITH {BRONZE_CTE},{CANDIDATES_CTE},{SILVER_CTE},
latest AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS r FROM silver)
SELECT symbol, date, open, high, low, close, volume FROM latest WHERE r = 1"""

SYMBOL_COVERAGE_SQL = f"""WITH {BRONZE_CTE},{CANDIDATES_CTE},{SILVER_CTE}
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       count(DISTINCT strftime(date, '%Y-%m')) AS months
FROM silver GROUP BY symbol"""

SUSPECT_BARS_SQL = f"""WITH {BRONZE_CTE},{CANDIDATES_CTE},{SILVER_CTE},
flags AS (
    SELECT symbol, date, high < low AS high_below_low, open < 0 AS negative_open,
           (open < low OR open > high) AS open_outside, (close < low OR close > high) AS close_outside
    FROM silver
)
SELECT * FROM flags WHERE high_below_low OR negative_open OR open_outside OR close_outside"""

HOURLY_COUNTS_SQL = f"""WITH {BRONZE_CTE},{CANDIDATES_CTE}
SELECT b.symbol, date_trunc('hour', b.kafka_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS messages, count(c."offset") AS valid
FROM bronze b
LEFT JOIN candidates c ON b."partition" = c."partition" AND b."offset" = c."offset"
GROUP BY 1, 2"""

PARTITION_SUMMARY_SQL = f"""WITH {BRONZE_CTE}
SELECT "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min(kafka_timestamp) AS min_timestamp, max(kafka_timestamp) AS max_timestamp,
       count(*) FILTER (WHERE NOT readable) AS unreadable
FROM bronze GROUP BY "partition" """

KEY_MISMATCH_SQL = f"""WITH {BRONZE_CTE}
SELECT "partition", "offset", decode("key") AS key_text, symbol
FROM bronze WHERE "key" IS NOT NULL AND (symbol IS NULL OR decode("key") <> symbol)"""

SYMBOL_VARIANTS_SQL = f"""WITH {BRONZE_CTE},
per_text AS (
    SELECT symbol, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS normalized, count(*) AS messages
    FROM bronze WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT symbol, normalized, messages FROM per_text
WHERE normalized IN (SELECT normalized FROM per_text GROUP BY normalized HAVING count(*) > 1)"""

EXACT_DUPLICATES_SQL = r"""
WITH ordered AS (
    SELECT "partition", "offset",
           first_value("partition") OVER w AS first_partition,
           first_value("offset") OVER w AS first_offset
    FROM price_messages WHERE "value" IS NOT NULL
    WINDOW w AS (PARTITION BY "value" ORDER BY "partition", "offset")
)
SELECT * FROM ordered WHERE NOT ("partition" = first_partition AND "offset" = first_offset)"""

OUT_OF_ORDER_SQL = r"""
WITH ahead AS (
    SELECT "partition", "offset", "timestamp",
           max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
    FROM price_messages
)
SELECT "partition", "offset", "timestamp", (epoch_us(top) - epoch_us("timestamp")) / 1000000.0 AS behind_seconds
FROM ahead WHERE "timestamp" < top"""

# Dead letters: symbol and error only when they are JSON strings.
DEAD_LETTER_CTE = r"""
dl AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN "value" IS NOT NULL AND json_valid(decode("value")) THEN decode("value")::JSON END AS j
    FROM dead_letters
),
fields AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN j->>'$.symbol' END AS symbol,
           CASE WHEN json_type(j, '$.error') = 'VARCHAR' THEN j->>'$.error' END AS error,
           CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN TRY_CAST(j->>'$.timestamp' AS TIMESTAMPTZ) END AS rejected_at
    FROM dl
),
kinds AS (
    SELECT *, CASE WHEN error IS NULL THEN 'unreadable'
                   WHEN starts_with(error, 'Missing field') THEN 'missing_field'
                   WHEN starts_with(error, 'Symbol must be string') THEN 'symbol_type'
                   WHEN starts_with(error, 'Data validation failed') THEN 'validation'
                   ELSE 'other' END AS kind
    FROM fields
)"""

DEAD_LETTER_RECORDS_SQL = f"WITH {DEAD_LETTER_CTE}\nSELECT \"partition\", \"offset\", symbol, error, rejected_at FROM kinds"
DEAD_LETTER_MONITOR_SQL = f"WITH {DEAD_LETTER_CTE}\nSELECT \"partition\", \"offset\", symbol, error FROM kinds"
DEAD_LETTER_KINDS_SQL = f"WITH {DEAD_LETTER_CTE}\nSELECT kind, count(*) AS messages FROM kinds GROUP BY kind"
DEAD_LETTER_RATE_SQL = f"""WITH {DEAD_LETTER_CTE}
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, kind, count(*) AS messages
FROM kinds GROUP BY 1, 2"""

# The CSV publisher's verdict on each row.
CSV_NUMBER = (
    "CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN trim({c})::DOUBLE "
    "WHEN lower(trim({c})) IN ('nan', '+nan', '-nan') THEN 'nan'::DOUBLE "
    "WHEN lower(trim({c})) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'inf'::DOUBLE "
    "WHEN lower(trim({c})) IN ('-inf', '-infinity') THEN '-inf'::DOUBLE END"
)


def _num(c: str) -> str:
    return CSV_NUMBER.format(c=c)


VERDICT_CTE = f"""
typed AS (
    SELECT *, {_num('open')} AS n_open, {_num('high')} AS n_high, {_num('low')} AS n_low, {_num('close')} AS n_close,
           {_num('volume')} AS n_volume
    FROM bar_csv
),
verdicts AS (
    SELECT date, open, high, low, close, volume, symbol,
           CASE WHEN symbol IS NULL THEN 'Symbol must be string, got null'
                WHEN open IS NOT NULL AND n_open IS NULL THEN 'Data validation failed: open'
                WHEN high IS NOT NULL AND n_high IS NULL THEN 'Data validation failed: high'
                WHEN low IS NOT NULL AND n_low IS NULL THEN 'Data validation failed: low'
                WHEN close IS NOT NULL AND n_close IS NULL THEN 'Data validation failed: close'
                WHEN n_volume IS NULL OR isnan(n_volume) OR isinf(n_volume)
                     OR TRY_CAST(trunc(n_volume) AS BIGINT) IS NULL THEN 'Data validation failed: volume'
           END AS error,
           n_open, n_high, n_low, n_close, TRY_CAST(trunc(n_volume) AS BIGINT) AS n_volume_long
    FROM typed
)"""

CSV_VERDICTS_SQL = f"WITH {VERDICT_CTE}\nSELECT date, open, high, low, close, volume, symbol, error FROM verdicts"

PUBLISH_SUMMARY_SQL = f"""WITH {VERDICT_CTE}
SELECT 'daily_bars' AS topic, count(*) AS total, count(*) FILTER (WHERE error IS NULL) AS sent,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed
FROM verdicts"""

PUBLISHED_SQL = f"""WITH {VERDICT_CTE}
SELECT (('0x' || substr(md5(symbol), 1, 8))::BIGINT % 4)::INTEGER AS "partition", date, symbol,
       n_open AS open, n_high AS high, n_low AS low, n_close AS close, n_volume_long AS volume, 'csv_file' AS source
FROM verdicts WHERE error IS NULL"""

SYMBOL_PARTITIONS_SQL = r"""
SELECT symbol, (('0x' || substr(md5(symbol), 1, 8))::BIGINT % 4)::INTEGER AS "partition", count(*) AS rows
FROM bar_csv WHERE symbol IS NOT NULL GROUP BY symbol"""

CSV_TYPED_SQL = f"""
SELECT CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
       {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low, {_num('close')} AS close,
       {_num('volume')} AS volume, symbol
FROM bar_csv"""

CSV_METRICS_BRONZE_CTE = f"""{VERDICT_CTE},
bronze AS (
    SELECT date, symbol, n_open AS open, n_high AS high, n_low AS low, n_close AS close, n_volume_long AS volume,
           'run' AS processed_at, 'csv_file' AS source, TIMESTAMP '2000-01-01' AS kafka_timestamp, true AS readable,
           row_number() OVER () AS "offset", 0 AS "partition"
    FROM verdicts WHERE error IS NULL
)"""

CSV_TO_MONTHLY_METRICS_SQL = f"WITH {CSV_METRICS_BRONZE_CTE},{CANDIDATES_CTE},{SILVER_CTE}{GOLD_SELECT}"

# Landed responses flattened: one row per well-formed day, fields read by position.
RESPONSE_BARS_CTE = f"""
resp AS (
    SELECT response_id, symbol, fetched_at,
           CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS j
    FROM api_responses
),
series AS (
    SELECT response_id, symbol, fetched_at, j->'$."Time Series (Daily)"' AS ts
    FROM resp WHERE json_type(j, '$."Time Series (Daily)"') = 'OBJECT'
),
days AS (
    SELECT response_id, symbol, fetched_at, e.key AS day, e.value AS obj
    FROM series, json_each(series.ts) AS e
),
fields AS (
    SELECT d.response_id, d.day, g.id AS pos, json_extract_string(g.value, '$') AS txt
    FROM days d, json_each(CASE WHEN json_type(d.obj) = 'OBJECT' THEN d.obj ELSE '{{}}'::JSON END) AS g
),
numbered AS (
    SELECT response_id, day, pos, {_num('txt')} AS num FROM fields
),
per_day AS (
    SELECT response_id, day, count(*) AS n, bool_and(num IS NOT NULL) AS all_numbers,
           list(num ORDER BY pos) AS nums
    FROM numbered GROUP BY response_id, day
),
bars AS (
    SELECT d.response_id, d.symbol, d.fetched_at,
           try_strptime(d.day, '%Y-%m-%d')::DATE AS date,
           p.nums[1] AS open, p.nums[2] AS high, p.nums[3] AS low, p.nums[4] AS close, p.nums[5] AS volume
    FROM days d JOIN per_day p ON d.response_id = p.response_id AND d.day = p.day
    WHERE p.n = 5 AND p.all_numbers AND regexp_matches(d.day, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
      AND try_strptime(d.day, '%Y-%m-%d') IS NOT NULL
)"""

RESPONSE_BARS_SQL = f"""WITH {RESPONSE_BARS_CTE}
SELECT response_id, symbol, fetched_at, date, open, high, low, close, volume FROM bars"""

LATEST_RESPONSE_BARS_SQL = f"""WITH {RESPONSE_BARS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, response_id DESC) AS rn FROM bars
)
SELECT symbol, date, open, high, low, close, volume, response_id FROM ranked WHERE rn = 1"""

RESPONSE_COVERAGE_SQL = f"""WITH {RESPONSE_BARS_CTE},
per_symbol AS (
    SELECT r.symbol, count(*) AS responses,
           count(*) FILTER (WHERE json_type(r.j, '$."Time Series (Daily)"') = 'OBJECT') AS usable,
           max(r.fetched_at) AS last_fetched_at
    FROM resp r GROUP BY r.symbol
),
covered AS (
    SELECT symbol, count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date
    FROM bars GROUP BY symbol
)
SELECT p.symbol, p.responses, p.usable, p.responses - p.usable AS failed, coalesce(c.days, 0) AS days,
       c.first_date, c.last_date, p.last_fetched_at
FROM per_symbol p LEFT JOIN covered c ON p.symbol = c.symbol"""

# History merge: new bars over history; latest fetch, then highest id; then
# the greatest values (the tie order Spark's struct maximum uses).
MERGE_ROWS_CTE = f"""{RESPONSE_BARS_CTE},
history AS ({CSV_TYPED_SQL}),
merge_rows AS (
    SELECT date, open, high, low, close, volume, symbol, 0 AS is_new,
           NULL::TIMESTAMPTZ AS fetched_at, NULL::BIGINT AS response_id FROM history
    UNION ALL
    SELECT date, open, high, low, close, volume, symbol, 1, fetched_at, response_id FROM bars
)"""

_MERGE_ORDER = (
    "is_new DESC, fetched_at DESC NULLS LAST, response_id DESC NULLS LAST, open DESC NULLS LAST, "
    "high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST"
)

HISTORY_MERGE_SQL = f"""WITH {MERGE_ROWS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY {_MERGE_ORDER}) AS rn
    FROM merge_rows WHERE symbol IS NOT NULL AND date IS NOT NULL
)
SELECT date, open, high, low, close, volume, symbol FROM ranked WHERE rn = 1
UNION ALL
SELECT date, open, high, low, close, volume, symbol FROM merge_rows WHERE symbol IS NULL OR date IS NULL"""

HISTORY_MERGE_BY_DATE_SQL = f"""WITH {MERGE_ROWS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY {_MERGE_ORDER}, symbol DESC NULLS LAST) AS rn
    FROM merge_rows
)
SELECT date, open, high, low, close, volume, symbol FROM ranked WHERE rn = 1"""

# Candidates that keep an unparsable date under a null day.
UNDATED_CANDIDATES_CTE = CANDIDATES_CTE.replace(" AND day IS NOT NULL", "")

MONTHLY_KEEP_UNDATED_SQL = f"WITH {BRONZE_CTE},{UNDATED_CANDIDATES_CTE},{SILVER_CTE}{GOLD_SELECT}"

SILVER_PLAIN_SQL = f"""WITH {BRONZE_CTE},{CANDIDATES_CTE},{SILVER_CTE}
SELECT date, symbol, round((high - low)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS daily_range,
       round((close - open)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS price_change, close
FROM silver"""

GOLD_PREVIEW_SQL = f"""WITH {BRONZE_CTE},{CANDIDATES_CTE},{SILVER_CTE}, gold AS ({GOLD_SELECT})
SELECT (row_number() OVER (ORDER BY symbol ASC NULLS FIRST, month ASC NULLS FIRST))::INTEGER AS position, *
FROM gold ORDER BY symbol ASC NULLS FIRST, month ASC NULLS FIRST LIMIT 10"""

CSV_TO_SILVER_SQL = f"""WITH {CSV_METRICS_BRONZE_CTE},{CANDIDATES_CTE},{SILVER_CTE}
SELECT date, symbol, open, high, low, close, volume, daily_range, price_change FROM silver"""

# The merged history as the publisher reads it back: dates as text, numbers as numbers.
_HISTORY_RANKED = f"""
ranked_history AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY {_MERGE_ORDER}) AS rn
    FROM merge_rows WHERE symbol IS NOT NULL AND date IS NOT NULL
),
merged_history AS (
    SELECT date, open, high, low, close, volume, symbol FROM ranked_history WHERE rn = 1
    UNION ALL
    SELECT date, open, high, low, close, volume, symbol FROM merge_rows WHERE symbol IS NULL OR date IS NULL
),
history_published AS (
    SELECT (('0x' || substr(md5(symbol), 1, 8))::BIGINT % 4)::INTEGER AS "partition",
           strftime(date, '%Y-%m-%d') AS date, symbol, open, high, low, close,
           TRY_CAST(trunc(volume) AS BIGINT) AS volume, 'csv_file' AS source
    FROM merged_history
    WHERE symbol IS NOT NULL AND volume IS NOT NULL AND isfinite(volume)
      AND TRY_CAST(trunc(volume) AS BIGINT) IS NOT NULL
)"""

HISTORY_TO_TOPIC_SQL = f"""WITH {MERGE_ROWS_CTE},{_HISTORY_RANKED}
SELECT * FROM history_published"""

# Full refresh: the published history joins the topic with a later broker time.
REFRESH_BRONZE_CTE = f"""{MERGE_ROWS_CTE},{_HISTORY_RANKED},{BRONZE_CTE.replace("bronze AS (", "topic_bronze AS (", 1)},
bronze AS (
    SELECT "partition", "offset", "key", kafka_timestamp, readable, date, symbol, open, high, low, close, volume,
           processed_at, source FROM topic_bronze
    UNION ALL
    SELECT "partition", -row_number() OVER () AS "offset", NULL AS "key", TIMESTAMPTZ '9999-01-01 00:00:00+00' AS kafka_timestamp,
           true AS readable, date, symbol, open, high, low, close, volume, 'refresh' AS processed_at, source
    FROM history_published
)"""

REFRESH_GOLD_SQL = f"WITH {REFRESH_BRONZE_CTE},{CANDIDATES_CTE},{SILVER_CTE}{GOLD_SELECT}"

LAYER_COUNTS_SQL = f"""WITH {MERGE_ROWS_CTE},{_HISTORY_RANKED},{BRONZE_CTE},{CANDIDATES_CTE},{SILVER_CTE},
gold AS ({GOLD_SELECT})
SELECT 'history' AS layer, count(*) AS rows FROM merged_history
UNION ALL SELECT 'bronze', count(*) FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', count(*) FROM gold"""

# Query name -> statement.
ORACLES = {
    "job_bronze": BRONZE_SQL,
    "topic_to_monthly_metrics": MONTHLY_METRICS_SQL,
    "job_gold": MONTHLY_METRICS_SQL,
    "monitor_prices": PRICE_MONITOR_SQL,
    "silver_rejects": SILVER_REJECTS_SQL,
    "monitor_invalid_prices": SILVER_REJECTS_SQL,
    "bar_versions": BAR_VERSIONS_SQL,
    "latest_bar_per_symbol": LATEST_BAR_SQL,
    "symbol_coverage": SYMBOL_COVERAGE_SQL,
    "silver_suspect_bars": SUSPECT_BARS_SQL,
    "stream_hourly_message_counts": HOURLY_COUNTS_SQL,
    "topic_partition_summary": PARTITION_SUMMARY_SQL,
    "key_symbol_mismatch": KEY_MISMATCH_SQL,
    "symbol_text_variants": SYMBOL_VARIANTS_SQL,
    "exact_duplicate_messages": EXACT_DUPLICATES_SQL,
    "out_of_order_messages": OUT_OF_ORDER_SQL,
    "dead_letter_records": DEAD_LETTER_RECORDS_SQL,
    "monitor_dead_letters": DEAD_LETTER_MONITOR_SQL,
    "dead_letter_reason_counts": DEAD_LETTER_KINDS_SQL,
    "stream_dead_letter_rate": DEAD_LETTER_RATE_SQL,
    "csv_row_verdicts": CSV_VERDICTS_SQL,
    "publish_summary": PUBLISH_SUMMARY_SQL,
    "symbol_partitions": SYMBOL_PARTITIONS_SQL,
    "stream_publish_csv": PUBLISHED_SQL,
    "csv_history_typed": CSV_TYPED_SQL,
    "csv_to_monthly_metrics": CSV_TO_MONTHLY_METRICS_SQL,
    "api_response_bars": RESPONSE_BARS_SQL,
    "stream_response_landing": RESPONSE_BARS_SQL,
    "latest_response_bars": LATEST_RESPONSE_BARS_SQL,
    "response_coverage": RESPONSE_COVERAGE_SQL,
    "job_history": HISTORY_MERGE_SQL,
    "history_merge_by_date": HISTORY_MERGE_BY_DATE_SQL,
    "monthly_metrics_keep_undated": MONTHLY_KEEP_UNDATED_SQL,
    "silver_plain_doubles": SILVER_PLAIN_SQL,
    "gold_preview": GOLD_PREVIEW_SQL,
    "csv_to_silver": CSV_TO_SILVER_SQL,
    "history_to_topic": HISTORY_TO_TOPIC_SQL,
    "layer_row_counts": LAYER_COUNTS_SQL,
}
