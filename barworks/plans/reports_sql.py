"""DuckDB SQL stating what the queries of :mod:`barworks.plans.reports` return, used to check them."""

from __future__ import annotations

from .sql import (
    BRONZE_CTE,
    CANDIDATES_CTE,
    GOLD_SELECT,
    MERGE_ROWS_CTE,
    RESPONSE_BARS_CTE,
    SILVER_CTE,
    SILVER_REJECTS_SQL,
    _HISTORY_RANKED,
)

_SILVER = f"WITH {BRONZE_CTE},{CANDIDATES_CTE},{SILVER_CTE}"
_VERSION = "processed_at DESC, open DESC, high DESC, low DESC, close DESC, volume DESC"
_VALUES = "row(open, high, low, close, volume)"


def _gold_where(condition: str) -> str:
    """Monthly metrics from the candidates that meet a condition."""
    return f"(WITH {SILVER_CTE.replace('FROM candidates', f'FROM candidates WHERE {condition}')}{GOLD_SELECT})"


BAR_TIMELINE_SQL = f"""WITH {BRONZE_CTE},{CANDIDATES_CTE},
moments AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, day, kafka_timestamp ORDER BY {_VERSION}) AS rn FROM candidates
),
steps AS (
    SELECT *, lag({_VALUES}) OVER (PARTITION BY symbol, day ORDER BY kafka_timestamp) AS before FROM moments WHERE rn = 1
)
SELECT symbol, day AS date, kafka_timestamp AS valid_from,
       lead(kafka_timestamp) OVER (PARTITION BY symbol, day ORDER BY kafka_timestamp) AS valid_to,
       open, high, low, close, volume
FROM steps WHERE before IS NULL OR before <> {_VALUES}"""

# Every ticker beside every trading day, which only a small table allows.
MISSING_TRADING_DAYS_SQL = f"""{_SILVER},
days AS (SELECT date, row_number() OVER (ORDER BY date) AS number FROM (SELECT DISTINCT date FROM silver)),
spans AS (SELECT symbol, min(date) AS low, max(date) AS high FROM silver GROUP BY symbol),
missed AS (
    SELECT p.symbol, d.date, d.number - row_number() OVER (PARTITION BY p.symbol ORDER BY d.date) AS run
    FROM spans p JOIN days d ON d.date BETWEEN p.low AND p.high
    WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.symbol = p.symbol AND s.date = d.date)
)
SELECT symbol, min(date) AS first_missing, max(date) AS last_missing, count(*) AS days FROM missed GROUP BY symbol, run"""

MONTHLY_RETURNS_SQL = f"""{_SILVER},
closes AS (
    SELECT symbol, strftime(date, '%Y-%m') AS month, arg_max(close, date) AS month_close FROM silver GROUP BY 1, 2
),
returns AS (SELECT *, lag(month_close) OVER (PARTITION BY symbol ORDER BY month) AS previous_close FROM closes)
SELECT *, (month_close - previous_close) / previous_close AS monthly_return FROM returns"""

REJECT_TREND_SQL = f"""
WITH rejected AS ({SILVER_REJECTS_SQL}),
dated AS (SELECT "partition", "offset", ("timestamp" AT TIME ZONE 'UTC')::DATE AS day FROM price_messages),
totals AS (SELECT day, count(*) AS day_messages FROM dated GROUP BY day)
SELECT d.day, r.reason, count(*) AS messages, any_value(t.day_messages) AS day_messages
FROM (SELECT DISTINCT * FROM dated) d JOIN rejected r USING ("partition", "offset") JOIN totals t USING (day) GROUP BY d.day, r.reason"""

_METRICS = ("avg_close", "max_high", "min_low", "avg_volume", "net_price_change", "avg_daily_range")
_IN_TIME = "kafka_timestamp AT TIME ZONE 'UTC' < date_trunc('month', day) + INTERVAL 1 MONTH"
RESTATED_MONTHS_SQL = f"""WITH {BRONZE_CTE},{CANDIDATES_CTE},
reported AS {_gold_where(_IN_TIME)},
current_gold AS {_gold_where("true")}
""" + " UNION ALL ".join(
    f"SELECT symbol, month, '{m}' AS metric, r.{m}::DOUBLE AS reported, c.{m}::DOUBLE AS current "
    f"FROM reported r JOIN current_gold c USING (symbol, month) WHERE r.{m} IS DISTINCT FROM c.{m}"
    for m in _METRICS
)

TRACE_SILVER_BARS_SQL = f"""WITH {BRONZE_CTE},{CANDIDATES_CTE},{RESPONSE_BARS_CTE.replace("fields AS", "members AS").replace("FROM fields", "FROM members")},
picked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY kafka_timestamp DESC, {_VERSION}, "partition", "offset") AS rn
    FROM candidates
),
sources AS (
    SELECT p.*, b.response_id, row_number() OVER (
        PARTITION BY p.symbol, p.day ORDER BY b.fetched_at DESC NULLS LAST, b.response_id DESC NULLS LAST) AS nearest
    FROM (SELECT * FROM picked WHERE rn = 1) p LEFT JOIN bars b
      ON b.symbol = p.symbol AND b.date = p.day AND b.fetched_at <= p.kafka_timestamp
     AND b.open = p.open AND b.high = p.high AND b.low = p.low AND b.close = p.close AND trunc(b.volume) = p.volume
)
SELECT symbol, day AS date, "partition", "offset", kafka_timestamp, response_id FROM sources WHERE nearest = 1"""

_KEPT = "NOT (kafka_timestamp >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND kafka_timestamp < TIMESTAMPTZ '2026-07-01 00:00:00+00')"
WITHDRAW_SQL = f"WITH {BRONZE_CTE},{CANDIDATES_CTE} SELECT * FROM {_gold_where(_KEPT)}"

_UNEQUAL = ", ".join(f"CASE WHEN s.{m} IS DISTINCT FROM g.{m} THEN '{m}' END" for m in _METRICS)
SERVING_MATCHES_GOLD_SQL = f"""WITH {BRONZE_CTE},{CANDIDATES_CTE},
served AS {_gold_where("kafka_timestamp < TIMESTAMPTZ '2026-07-01 00:00:00+00'")},
gold AS {_gold_where("true")},
pairs AS (
    SELECT coalesce(s.symbol, g.symbol) AS symbol, coalesce(s.month, g.month) AS month,
           s.symbol IS NULL AS unserved, g.symbol IS NULL AS gone, concat_ws(',', {_UNEQUAL}) AS metrics
    FROM served s FULL JOIN gold g ON s.symbol = g.symbol AND s.month = g.month
)
SELECT 'before' AS checked, symbol, month,
       CASE WHEN unserved THEN 'gold_only' WHEN gone THEN 'serving_only' ELSE 'differs' END AS status,
       CASE WHEN NOT unserved AND NOT gone THEN metrics END AS metrics
FROM pairs WHERE metrics <> ''"""

PUBLISH_CHANGED_BARS_SQL = f"""WITH {MERGE_ROWS_CTE},{_HISTORY_RANKED},{BRONZE_CTE},{CANDIDATES_CTE},{SILVER_CTE}
SELECT h.* FROM history_published h
LEFT JOIN silver s ON s.symbol = h.symbol AND strftime(s.date, '%Y-%m-%d') = h.date
WHERE h.date IS NOT NULL AND isfinite(h.open) AND isfinite(h.high) AND isfinite(h.low) AND isfinite(h.close)
  AND h.close > 0 AND h.volume > 0
  AND (s.symbol IS NULL OR row(s.open, s.high, s.low, s.close, s.volume) <> row(h.open, h.high, h.low, h.close, h.volume))"""

# Silver as it stood after each month, compared with the month before.
VERSIONED_SILVER_SQL = f"""WITH {BRONZE_CTE},{CANDIDATES_CTE},
loads AS (SELECT DISTINCT date_trunc('month', kafka_timestamp AT TIME ZONE 'UTC') AS month FROM bronze WHERE kafka_timestamp IS NOT NULL),
states AS (
    SELECT l.month, c.symbol, c.day, arg_max({_VALUES}, row(kafka_timestamp, processed_at, open, high, low, close, volume)) AS bar
    FROM loads l JOIN candidates c ON c.kafka_timestamp AT TIME ZONE 'UTC' < l.month + INTERVAL 1 MONTH GROUP BY 1, 2, 3
),
compared AS (
    SELECT month, bar, lag(bar) OVER (PARTITION BY symbol, day ORDER BY month) AS before FROM states
)
SELECT strftime(l.month, '%Y-%m') AS load, count(bar) FILTER (WHERE before IS NULL) AS added,
       count(bar) FILTER (WHERE before <> bar) AS changed, count(bar) FILTER (WHERE before = bar) AS unchanged
FROM loads l LEFT JOIN compared USING (month) GROUP BY 1"""

PRICE_JUMPS_SQL = f"""{_SILVER},
pairs AS (
    SELECT symbol, date, close, lag(date) OVER w AS previous_date, lag(close) OVER w AS previous_close
    FROM silver WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT *, (close - previous_close) / previous_close AS change FROM pairs
WHERE abs(close::VARCHAR::DECIMAL(36, 10) - previous_close::VARCHAR::DECIMAL(36, 10)) * 10 > previous_close::VARCHAR::DECIMAL(36, 10)"""

# Query name -> statement.
ORACLES = {
    "bar_timeline": BAR_TIMELINE_SQL,
    "missing_trading_days": MISSING_TRADING_DAYS_SQL,
    "monthly_returns": MONTHLY_RETURNS_SQL,
    "reject_trend": REJECT_TREND_SQL,
    "restated_months": RESTATED_MONTHS_SQL,
    "trace_silver_bars": TRACE_SILVER_BARS_SQL,
    "withdraw_faulty_publish": WITHDRAW_SQL,
    "serving_matches_gold": SERVING_MATCHES_GOLD_SQL,
    "publish_changed_bars": PUBLISH_CHANGED_BARS_SQL,
    "versioned_silver": VERSIONED_SILVER_SQL,
    "stream_price_jumps": PRICE_JUMPS_SQL,
}
