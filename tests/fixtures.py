"""Small inputs built by the tests, including odd rows. All content is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from barworks.schemas import API_RESPONSE, CSV_TEXT, TOPIC_RECORD

# An edge-case CSV history: valid bars, a repeated bar, inverted prices, a bad
# date, zero close, fractional volume, empty cells, non-numeric text.
EDGE_CSV = """date,open,high,low,close,volume,symbol
2024-01-02,10.0,10.75,9.5,10.5,1000.0,AAA
2024-01-03,10.5,11.25,10.0,10.25,2001.9,AAA
2024-02-01,10.25,12.0,10.25,11.75,3000.0,AAA
2024-01-02,20.0,21.0,19.0,19.5,500.0,BBB
2024-01-02,20.0,21.0,19.0,19.5,500.0,BBB
2024-01-02,-1.0,4.0,6.0,5.0,10.0,CCC
not-a-date,1.0,2.0,1.0,2.0,10.0,DDD
2024-01-04,10.0,11.0,9.0,0.0,100.0,AAA
2024-01-05,10.0,11.0,9.0,10.0,0.9,AAA
2024-01-08,,11.0,9.0,10.0,100.0,AAA
,10.0,11.0,9.0,10.0,100.0,AAA
2024-01-09,10.0,11.0,9.0,10.0,100.0,
2024-01-10,abc,11.0,9.0,10.0,100.0,AAA
2024-01-11,10.0,11.0,9.0,10.0,,AAA
2024-01-12,10.0,11.0,9.0,10.0,inf,AAA
"""

EDGE_GOLD = [
    ("AAA", "2024-01", 10.38, 11.25, 9.5, 1501, 0.25, 1.25),
    ("AAA", "2024-02", 11.75, 12.0, 10.25, 3000, 1.5, 1.75),
    ("BBB", "2024-01", 19.5, 21.0, 19.0, 500, -0.5, 2.0),
    ("CCC", "2024-01", 5.0, 4.0, 6.0, 10, 6.0, -2.0),
]

CLOCK = dt.datetime(2026, 6, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)


def edge_rows(spark):
    lines = EDGE_CSV.strip().splitlines()[1:]
    rows = [tuple((cell if cell != "" else None) for cell in line.split(",")) for line in lines]
    return spark.createDataFrame(rows, CSV_TEXT)


def write_edge_csv(path: str) -> str:
    with open(path, "w") as fh:
        fh.write(EDGE_CSV)
    return path


def topic_rows(spark, payloads, start=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), partition=0, keys=None):
    """Topic records carrying the given payload texts (None for a null value)."""
    rows = []
    for i, text in enumerate(payloads):
        key = None if keys is None else (None if keys[i] is None else keys[i].encode())
        value = None if text is None else text.encode()
        rows.append((key, value, "daily_bars", partition, i, start + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def message(date="2024-01-02", symbol="AAA", open=10.0, high=11.0, low=9.0, close=10.5, volume=1000,
            processed_at="2026-01-01T00:00:00+00:00", source="csv_file", **extra):
    body = {"date": date, "open": open, "high": high, "low": low, "close": close, "volume": volume,
            "symbol": symbol, "processed_at": processed_at, "source": source}
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not _ABSENT})


_ABSENT = object()
ABSENT = _ABSENT


def series_body(days: dict, note: str | None = None) -> str:
    """A quote response body with a daily series (day -> five text fields)."""
    body = {"Meta Data": {"2. Symbol": "X"}, "Time Series (Daily)": days}
    return json.dumps(body, indent=4)


def responses(spark, bodies):
    rows = [
        (i + 1, sym, dt.datetime(2026, 1, 1 + i, tzinfo=dt.timezone.utc), body)
        for i, (sym, body) in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, API_RESPONSE)
