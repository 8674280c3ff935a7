import datetime as dt
import json
import os

from barworks.operators import history as H
from barworks.plans import jobs
from barworks.schemas import HISTORY
from barworks.sources.files import latest_snapshot, read_csv_text, write_history_snapshot
from fixtures import responses, series_body

GOOD_DAYS = {
    "2024-01-03": {"1. open": "10.5", "2. high": "11.25", "3. low": "10.0", "4. close": "10.25", "5. volume": "2001"},
    "2024-01-02": {"1. open": "10.0", "2. high": "10.75", "3. low": "9.5", "4. close": "10.5", "5. volume": "1000"},
}


def test_flatten_and_errors(spark):
    bad_days = {
        "2024-01-04": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2"},
        "2024-01-05": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "-"},
        "01/06/2024": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "5"},
        "2024-01-08": {"a": "1", "b": "2", "c": "1", "d": "2", "e": "5"},
    }
    df = responses(spark, [
        ("AAA", series_body(GOOD_DAYS)),
        ("BBB", json.dumps({"Note": "rate limited"})),  # made-up notice for the test
        ("CCC", "{}"),
        ("DDD", None),
        ("EEE", '{"Time Series (Daily)": {"2024-01-02": {"1. open"'),
        ("aaa", series_body(bad_days)),
    ])
    bars = sorted((r.symbol, str(r.date), r.close, r.volume) for r in H.response_bars(df).collect())
    assert bars == [("AAA", "2024-01-02", 10.5, 1000.0), ("AAA", "2024-01-03", 10.25, 2001.0),
                    ("aaa", "2024-01-08", 2.0, 5.0)]
    errors = {(r.symbol, r.day): r.error for r in H.response_errors(df).collect()}
    assert errors[("BBB", None)] == "rate limited"
    assert errors[("CCC", None)] == errors[("DDD", None)] == errors[("EEE", None)] == "Unknown error"
    assert {k for k in errors if k[0] == "aaa"} == {("aaa", "2024-01-04"), ("aaa", "2024-01-05"), ("aaa", "01/06/2024")}
    assert all(errors.values())


def test_invalid_json_and_repeated_days(spark):
    """Bodies made up for the test: valid but for the text around them, and one that names a day twice."""
    good = series_body({"2024-01-02": GOOD_DAYS["2024-01-02"]})
    day = '"2024-01-02": {"a": "%s", "b": "2", "c": "1", "d": "2", "e": "5"}'
    twice = '{"Time Series (Daily)": {%s, %s, "2024-01-03": 5, %s}}' % (day % "1", day.replace("02", "04") % "7", day % "9")
    bodies = [good, good + " x", good + "]", good + "] x", good.replace('"', "'"), "[" + good + "]", twice,
              '{"Time Series (Daily)": {}}', '{"Time Series (Daily)": "x"}']
    df = responses(spark, [(str(i), b) for i, b in enumerate(bodies)])
    bars = sorted((r.symbol, r.date.day, r.open) for r in H.response_bars(df).collect())
    assert bars == [("0", 2, 10.0), ("6", 2, 9.0), ("6", 4, 7.0)]
    errors = sorted((r.symbol, r.day or "") for r in H.response_errors(df).collect())
    assert errors == [("1", ""), ("2", ""), ("3", ""), ("4", ""), ("5", ""), ("6", "2024-01-03"), ("8", "")]
    covered = {r.symbol: (r.responses, r.usable, r.failed, r.days) for r in H.response_coverage(df).collect()}
    assert covered["0"] == covered["6"][:3] + (1,) and covered["6"][3] == 2
    assert covered["7"] == (1, 1, 0, 0) and covered["8"] == (1, 0, 1, 0)


def test_merge_keeps_every_symbol(spark):
    old = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 10.0, 1.0, "AAA"), (dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 20.0, 1.0, "BBB"),
         (None, 1.0, 1.0, 1.0, 5.0, 1.0, "CCC"), (None, 1.0, 1.0, 1.0, 6.0, 1.0, "CCC")], HISTORY)
    new = spark.createDataFrame(
        [(1, "AAA", dt.datetime(2026, 1, 1), dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 11.0, 1.0),
         (2, "AAA", dt.datetime(2026, 1, 1), dt.date(2024, 1, 3), 1.0, 1.0, 1.0, 12.0, 1.0),
         (3, "AAA", dt.datetime(2025, 1, 1), dt.date(2024, 1, 3), 1.0, 1.0, 1.0, 99.0, 1.0)],
        "response_id long, symbol string, fetched_at timestamp, date date, open double, high double, low double, close double, volume double")
    merged = sorted((r.symbol, str(r.date), r.close) for r in H.merge_history(old, new).collect())
    assert merged == [("AAA", "2024-01-02", 11.0), ("AAA", "2024-01-03", 12.0), ("BBB", "2024-01-02", 20.0),
                      ("CCC", "None", 5.0), ("CCC", "None", 6.0)]
    by_date = H.merge_history(old, new, keys=("date",)).collect()
    assert len(by_date) == 3  # two dates and the null date


def test_history_job_writes_new_snapshots_and_is_idempotent(spark, workdir):
    df = responses(spark, [("AAA", series_body(GOOD_DAYS))])
    root = os.path.join(workdir, "history")
    first = jobs.job_history(spark, df, root, label="a")
    second = jobs.job_history(spark, df, root, label="b")
    assert first.outputs["history"] != second.outputs["history"] and os.path.isdir(first.outputs["history"])
    assert latest_snapshot(spark, root) == second.outputs["history"]
    a = sorted(tuple(r) for r in H.typed_history(read_csv_text(spark, first.outputs["history"])).collect())
    b = sorted(tuple(r) for r in H.typed_history(read_csv_text(spark, second.outputs["history"])).collect())
    assert a == b and len(a) == 2
    header = open([os.path.join(second.outputs["history"], n) for n in os.listdir(second.outputs["history"])
                   if n.endswith(".csv")][0]).readline().strip()
    assert header == "date,open,high,low,close,volume,symbol"


def test_reconcile_reports_each_kind_once(spark):
    from barworks.operators.reconcile import reconcile

    d = dt.date(2024, 1, 2)
    history = spark.createDataFrame(
        [(d, 1.0, 2.0, 0.5, 1.5, 10.0, "A"), (d, 1.0, 2.0, 0.5, 1.5, 10.0, "B"),
         (d, None, None, None, None, None, "C"), (None, 1.0, 1.0, 1.0, 1.0, 1.0, "D")], HISTORY)
    silver = spark.createDataFrame(
        [(d, "A", 1.0, 2.0, 0.5, 1.5, 10), (d, "B", 1.0, 2.0, 0.5, 1.6, 10), (d, "C", 1.0, 1.0, 1.0, 1.0, 1),
         (d, "E", 1.0, 1.0, 1.0, 1.0, 1)],
        "date date, symbol string, open double, high double, low double, close double, volume long")
    got = {(r.symbol, r.status) for r in reconcile(history, silver).collect()}
    assert got == {("B", "differs"), ("C", "differs"), ("E", "missing_in_history")}


def test_merging_again_with_the_same_responses_changes_nothing(spark):
    df = responses(spark, [("AAA", series_body(GOOD_DAYS))])
    old = spark.createDataFrame([(dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 10.0, 1.0, "AAA"),
                                 (None, 1.0, 1.0, 1.0, 5.0, 1.0, None)], HISTORY)
    once = H.merge_history(old, H.response_bars(df))
    twice = H.merge_history(once, H.response_bars(df))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, once.collect()), key=key) == sorted(map(tuple, twice.collect()), key=key)
    assert H.merge_history(old, H.response_bars(df.limit(0))).count() == old.count()


def test_reading_landed_response_files(spark, workdir):
    from barworks.sources.files import read_landed_responses

    for symbol, body in (("AAA", series_body(GOOD_DAYS)), ("BBB", json.dumps({"Note": "rate limited"}))):
        folder = os.path.join(workdir, "landing", f"symbol={symbol}")
        os.makedirs(folder)
        with open(os.path.join(folder, "response-1.json"), "w") as fh:
            fh.write(body)
    landed = read_landed_responses(spark, os.path.join(workdir, "landing"))
    assert sorted(r.symbol for r in landed.collect()) == ["AAA", "BBB"]
    assert landed.select("response_id").distinct().count() == 2
    bars = sorted((r.symbol, str(r.date)) for r in H.response_bars(landed).collect())
    assert bars == [("AAA", "2024-01-02"), ("AAA", "2024-01-03")]


def test_newest_snapshot_follows_time_not_label(spark, workdir):
    root = os.path.join(workdir, "history")
    for n, label in enumerate(("run-9", "run-10", None), 1):
        bars = [(f"T{n}", series_body(GOOD_DAYS))]
        report = jobs.job_history(spark, responses(spark, bars), root, label=label)
        assert latest_snapshot(spark, root) == report.outputs["history"] and report.counts["history_rows"] == 2 * n


def test_landed_tickers_are_as_requested(spark, workdir):
    for symbol in ("A B", "A+B", "A%B"):
        os.makedirs(os.path.join(workdir, f"symbol={symbol}"))
        with open(os.path.join(workdir, f"symbol={symbol}", "1.json"), "w") as f:
            f.write(series_body(GOOD_DAYS))
    report = jobs.job_history(spark, workdir, os.path.join(workdir, "history"))
    found = H.typed_history(read_csv_text(spark, report.outputs["history"])).select("symbol").distinct().collect()
    assert sorted(r.symbol for r in found) == ["A B", "A%B", "A+B"]


def test_odd_tickers_survive_a_snapshot(spark, workdir):
    tickers = ["", " ", "a\nb", "a\r\nb", "\r", 'say "hi"', '"', "a,b", "back\\", '\\"', "#x", "null", "\u2028", None, "AAA"]
    rows = [(dt.date(2024, 1, 2), float(i), None, float("nan"), float("inf"), 1.0, t) for i, t in enumerate(tickers)]
    root = os.path.join(workdir, "history")
    for own in (rows, [r for r in rows if "\n" not in (r[-1] or "") and "\r" not in (r[-1] or "")]):  # the others take a plain reader
        path, n = write_history_snapshot(spark.createDataFrame(own, HISTORY), root)
        assert n == len(own) and latest_snapshot(spark, root) == path
        back = H.typed_history(read_csv_text(spark, path)).collect()
        assert {r.open: (r.symbol, r.high, str(r.low), r.close) for r in back} == {r[1]: (r[-1], None, "nan", float("inf")) for r in own}
