import datetime as dt

from barworks.operators import topic_checks as Q
from fixtures import message, topic_rows


def test_out_of_order_blocks_match_brute_force(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    offsets_times = [(i, base + dt.timedelta(seconds=(i * 7) % 13)) for i in range(60)]
    records = topic_rows(spark, [message()] * 60).drop("timestamp").join(
        spark.createDataFrame([(o, t) for o, t in offsets_times], "offset long, timestamp timestamp"), "offset")
    got = sorted((r.offset, r.behind_seconds) for r in Q.out_of_order(records, block=4).collect())
    want = []
    top = None
    for o, t in offsets_times:
        if top is not None and t < top:
            want.append((o, (top - t).total_seconds()))
        top = t if top is None else max(top, t)
    assert got == want


def test_exact_duplicates_name_the_first_copy(spark):
    payloads = [message(), message(close=1.0), message(), None, None, message()]
    got = sorted((r.offset, r.first_offset) for r in Q.exact_duplicates(topic_rows(spark, payloads)).collect())
    assert got == [(2, 0), (5, 0)]


def test_text_variants_and_key_mismatch(spark):
    payloads = [message(symbol="AAA"), message(symbol="aaa"), message(symbol=" AAA "), message(symbol="BBB"),
                message(symbol="CCC")]
    variants = {r.symbol for r in Q.symbol_text_variants(topic_rows(spark, payloads)).collect()}
    assert variants == {"AAA", "aaa", " AAA "}
    keyed = topic_rows(spark, payloads, keys=["AAA", "AAA", None, "BBB ", None])
    assert sorted(r.offset for r in Q.key_symbol_mismatch(keyed).collect()) == [1, 3]
