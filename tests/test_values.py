import hashlib
import math

from pyspark.sql import functions as F

from barworks.functions.values import (
    exact_difference,
    parse_bar_date,
    parse_day,
    parse_number,
    symbol_partition,
    truncate_to_long,
)


def test_parse_number_accepts_numbers_nan_and_inf(spark):
    cases = ["10.5", " 7 ", "1e3", "-2.5E-2", "nan", "NaN", "-nan", "inf", "-Infinity", "INF",
             "1,204.50", "abc", "#N/A", "-", "", "1d", "0x10", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_number(F.col("t")).alias("v")).collect()}
    assert got["10.5"] == 10.5 and got[" 7 "] == 7.0 and got["1e3"] == 1000.0 and got["-2.5E-2"] == -0.025
    assert math.isnan(got["nan"]) and math.isnan(got["NaN"]) and math.isnan(got["-nan"])
    assert got["inf"] == math.inf and got["INF"] == math.inf and got["-Infinity"] == -math.inf
    for bad in ("1,204.50", "abc", "#N/A", "-", "", "1d", "0x10", None):
        assert got[bad] is None, bad


def test_truncate_to_long(spark):
    df = spark.createDataFrame([(2001.9,), (-0.9,), (float("nan"),), (float("inf"),), (9.3e18,), (None,)], "x double")
    got = [r.v for r in df.select(truncate_to_long(F.col("x")).alias("v")).collect()]
    assert got == [2001, 0, None, None, None, None]


def test_dates(spark):
    cases = ["2024-01-02", "2024-01-02 00:00:00", "2024-01-02T10:00:00", "2024-02-30", "02/01/2024",
             "not-a-date", "2024-1-2", "2024", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    rows = {r.t: (r.day, r.bar) for r in df.select("t", parse_day(F.col("t")).alias("day"),
                                                   parse_bar_date(F.col("t")).alias("bar")).collect()}
    assert str(rows["2024-01-02"][0]) == "2024-01-02" and str(rows["2024-01-02"][1]) == "2024-01-02"
    assert rows["2024-01-02 00:00:00"][0] is None and str(rows["2024-01-02 00:00:00"][1]) == "2024-01-02"
    assert str(rows["2024-01-02T10:00:00"][1]) == "2024-01-02"
    for bad in ("2024-02-30", "02/01/2024", "not-a-date", "2024-1-2", "2024", None):
        assert rows[bad] == (None, None), bad


def test_partition_matches_md5_rule(spark):
    symbols = ["QRTZ", "VOLT", "NA", "abc ", " ABC", "ÄÖ"]
    df = spark.createDataFrame([(s,) for s in symbols], "s string")
    got = {r.s: r.p for r in df.select("s", symbol_partition(F.col("s")).alias("p")).collect()}
    for s in symbols:
        assert got[s] == int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16) % 4


def test_exact_difference_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(10.375, 0.0), (1.005, 0.0), (0.3, 0.1), (-1.005, 0.0), (10.75, 9.5)], "a double, b double")
    got = [r.d for r in df.select(exact_difference(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [10.38, 1.01, 0.2, -1.01, 1.25]


from hypothesis import Phase, given, settings
from hypothesis import strategies as st

number_text = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.integers(-10**20, 10**20).map(str),
    st.from_regex(r"\A[ ]?[+-]?[0-9]{0,4}\.?[0-9]{0,4}([eE][+-]?[0-9]{1,3})?[ ]?\Z"),
    st.sampled_from(["nan", "NaN", "-inf", "+Infinity", "1,204.50", "abc", "#N/A", "-", ".", "e5", "1e", "0x1p3"]),
)


@settings(max_examples=40, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(number_text, min_size=1, max_size=30))
def test_parse_number_agrees_with_python_float(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_number(F.col("t")).alias("v")).collect()]
    for text, value in zip(texts, got):
        try:
            want = float(text)
        except ValueError:
            want = None
        if want is None:
            assert value is None, text
        elif math.isnan(want):
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, text


def test_truncation_stops_at_64_bits(spark):
    from barworks.functions.values import truncate_to_long

    xs = [2.0**63, 2.0**63 - 1024, -(2.0**63), -(2.0**64), 1.9, -1.9, float("nan"), float("inf")]
    frame = spark.createDataFrame([(x,) for x in xs], "x double")
    assert [r[0] for r in frame.select(truncate_to_long(frame.x)).collect()] == [None, 2**63 - 1024, -(2**63), None, 1, -1, None, None]
