import math

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barworks.operators.messages import dead_letter_fields, decode_prices, price_monitor_view, to_bronze
from barworks.operators.validation import encode_messages
from barworks.schemas import PUBLISHED
from fixtures import ABSENT, message, topic_rows


def test_decoding_follows_json_types(spark):
    payloads = [
        message(),                                   # complete
        message(venue="MAIN"),                       # unknown member ignored
        message(source=ABSENT),                      # absent text member
        message(volume=100.0),                       # volume written as a float
        message(open="1.5"),                         # price written as a string
        message(open=float("nan")),                  # NaN literal
        message(high=float("inf")),                  # Infinity literal
        '{"date": "2024-01-02", "open": 1',          # truncated
        None,                                        # no payload
        message(symbol=12),                          # ticker of the wrong type
    ]
    rows = to_bronze(topic_rows(spark, payloads)).collect()
    assert rows[0].open == 10.0 and rows[0].volume == 1000 and rows[0].source == "csv_file"
    assert rows[1].symbol == "AAA" and rows[1].close == 10.5
    assert rows[2].source is None and rows[2].symbol == "AAA"
    assert rows[3].volume is None and rows[3].open == 10.0
    assert rows[4].open is None and rows[4].high == 11.0
    assert math.isnan(rows[5].open)
    assert rows[6].high == math.inf
    for r in (rows[7], rows[8]):
        assert all(getattr(r, c) is None for c in ("date", "symbol", "open", "volume", "source"))
        assert r.kafka_timestamp is not None
    assert rows[9].symbol is None


def test_readable_flag(spark):
    payloads = [message(), "{}", "[1, 2]", '"text"', '{"open": 1', None]
    got = [r.readable for r in decode_prices(topic_rows(spark, payloads)).collect()]
    assert got == [True, True, False, False, False, False]


def test_dead_letter_symbol_only_when_string(spark):
    # made-up dead letters for the test
    payloads = ['{"symbol": NaN, "error": "Symbol must be string, got <class \'float\'>", "timestamp": "2026-01-01T00:00:00+00:00"}',
                '{"symbol": "AAA", "error": "Missing field: high", "timestamp": "2026-01-01T00:00:01.5+00:00"}',
                '{"symbol": 7, "error": 3}', "{bad"]
    rows = dead_letter_fields(topic_rows(spark, payloads)).collect()
    assert rows[0].symbol is None and rows[0].error.startswith("Symbol must be string")
    assert rows[1].symbol == "AAA" and rows[1].rejected_at is not None
    assert rows[2].symbol is None and rows[2].error is None
    assert rows[3].symbol is None and rows[3].error is None and rows[3].rejected_at is None


def test_price_monitor_never_fails(spark):
    rows = price_monitor_view(topic_rows(spark, [message(), "oops", None, message(close=float("nan"))])).collect()
    assert rows[0].close == 10.5 and rows[1].close is None and rows[2].symbol is None and math.isnan(rows[3].close)


prices = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
texts = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=15, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(st.tuples(texts, texts, prices, prices, prices, prices, st.one_of(st.none(), st.integers(-2**63, 2**63 - 1))),
                min_size=1, max_size=8))
def test_encoding_round_trips(spark, rows):
    rows = rows + [(None, "\x85 odd\u2028", float("nan"), float("inf"), -0.0, None, 2**63 - 1)]
    full = [(0, d, s, o, h, lo, c, v, "2026-01-01T00:00:00+00:00", "csv_file") for d, s, o, h, lo, c, v in rows]
    published = spark.createDataFrame(full, PUBLISHED)
    records = encode_messages(published).select(
        "key", "value", F.lit("daily_bars").alias("topic"), "partition", F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    back = decode_prices(records).collect()
    for src, got in zip(full, back):
        for i, name in enumerate(("date", "symbol", "open", "high", "low", "close", "volume", "processed_at", "source")):
            want, have = src[i + 1], getattr(got, name)
            if isinstance(want, float) and math.isnan(want):
                assert isinstance(have, float) and math.isnan(have)
            else:
                assert have == want, (name, want, have)


def test_encoded_messages_have_exactly_the_nine_members(spark):
    import json

    from barworks.operators import validation as V
    from fixtures import CLOCK, edge_rows

    rows = edge_rows(spark).union(spark.createDataFrame([("2024-01-02", "nan", "inf", "1", "2", "5", "ZZZ")],
                                                        edge_rows(spark).schema))
    records = V.encode_messages(V.published_rows(V.check_rows(rows), CLOCK)).collect()
    names = {"date", "open", "high", "low", "close", "volume", "symbol", "processed_at", "source"}
    decoded = [json.loads(bytes(r.value).decode("utf-8")) for r in records]  # Python reads bare NaN/Infinity
    assert all(set(d) == names for d in decoded)
    assert any(d["open"] is None for d in decoded)  # a null price is written out as null
    odd = [d for d in decoded if d["symbol"] == "ZZZ"][0]
    assert math.isnan(odd["open"]) and odd["high"] == math.inf
    assert all(bytes(r.key).decode() == d["symbol"] for r, d in zip(records, decoded))


def test_only_a_single_json_object_is_readable(spark):
    from barworks.operators.messages import decode_prices
    from fixtures import topic_rows

    good = '{"symbol": "AAA", "close": 1.5}'
    texts = [good, "\n" + good + " ", good + " x", good + good, good + "," + good, good.replace('"', "'"), "[" + good + "]", "5", "null", "", good[:-1],
             good + "]", good + "] junk", good + '],{"a":1}', "]" + good, good + '], [{"a": 1}', good + ",", good + ",5", good + ",[]"]
    found = decode_prices(topic_rows(spark, texts), keep=("offset",)).orderBy("offset").collect()
    assert [(r.symbol, r.close) for r in found] == [("AAA", 1.5)] * 2 + [(None, None)] * 17
