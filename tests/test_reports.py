"""Reports on bars over time: compared with DuckDB statements, and on small bars made up for the tests."""

import datetime as dt
import json
import os
import statistics

import pytest
from barworks.operators.reconcile import replay_dead_letters
from barworks.plans import jobs, reports
from barworks.plans.refresh import Layout
from barworks.plans.reports_sql import ORACLES
from barworks.schemas import CSV_TEXT, SILVER
from barworks.sources.layers import read_layer
from compare import differences
from fixtures import CLOCK, message, topic_rows

STORED = ("withdraw_faulty_publish", "serving_matches_gold", "publish_changed_bars", "versioned_silver", "stream_price_jumps")


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_statement(spark, data_root, name):
    sf = os.path.join(data_root, "sf0.001" if name in STORED else "sf0.01")
    assert differences(getattr(reports, name)(spark, sf), sf, ORACLES[name]) == []


@pytest.mark.parametrize("name", sorted(set(ORACLES) - set(STORED)))
def test_report_matches_statement_on_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert differences(getattr(reports, name)(spark, odd), odd, ORACLES[name]) == []


def _silver(spark, closes):
    """Silver bars from ``(symbol, date, close)``."""
    days = [(dt.date.fromisoformat(d), s, c) for s, d, c in closes]
    return spark.createDataFrame([(d, s, c, c, c, c, 1, "", None, 0.0, 0.0, None) for d, s, c in days], SILVER)


def test_second_publish_of_changes_sends_nothing(spark, workdir):
    """The history, made up for the test, holds a new bar, a changed one, an equal one, one that silver drops and a faulty row."""
    layout = Layout(workdir)
    csv = [("2024-01-02", "10", "11", "9", "10.5", "1000.7", "AAA"), ("2024-01-03", "10", "11", "9", "10.5", "5", "AAA"),
           ("2024-01-02", "10", "11", "9", "10.75", "1000", "BBB"), ("2024-01-02", "10", "11", "9", "0", "5", "CCC"),
           ("2024-01-02", "x", "11", "9", "1", "5", "CCC")]
    topic_rows(spark, [message(), message(symbol="BBB")], start=dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)).write.parquet(
        os.path.join(layout.price_topic.root, "run=old"))  # later than now: new messages must still win
    found = []
    for run in "abc":
        jobs.job_bronze(spark, layout.price_topic, layout.bronze, layout.bronze_checkpoint)
        jobs.job_silver(spark, layout.bronze, layout.silver)
        silver = read_layer(spark, layout.silver, SILVER)
        report = jobs.job_publish_changes(spark, spark.createDataFrame(csv, CSV_TEXT), silver, layout.price_topic, layout.dead_letter_topic, run)
        found.append([report.counts[c] for c in ("total", "sent", "failed", "left_out")])
    assert found == [[5, 2, 1, 2], [5, 0, 1, 4], [5, 0, 1, 4]]
    assert {(r.symbol, r.date.day): r.close for r in silver.collect()} == {("AAA", 2): 10.5, ("AAA", 3): 10.5, ("BBB", 2): 10.75}


def test_latest_correction_replaces_a_dead_letter(spark, workdir):
    """Letters and corrections made up for the test: two corrections, a faulty one, none, an unknown letter, a repeated letter."""
    row = {"date": "2024-01-02", "open": "1", "high": "2", "low": "1", "close": "x", "volume": "5", "symbol": "AAA", "error": "e"}
    letters = topic_rows(spark, [json.dumps(row), json.dumps(row), json.dumps({**row, "close": "3"}), json.dumps(row), "{bad"])
    at = dt.datetime(2026, 1, 1)
    fixes = [(1, 0, at, "7"), (2, 0, at, "8"), (3, 1, at, None), (4, 9, at, "1"), (5, 1, at + dt.timedelta(1), "y"), (6, 4, at, "6")]
    fixes = [(i, 0, offset, when, "2024-01-02", "1", "2", "1", close, "5", "AAA") for i, offset, when, close in fixes]
    corrections = spark.createDataFrame(
        fixes, "fix_id long, dead_partition int, dead_offset long, corrected_at timestamp, date string, open string, high string, "
        "low string, close string, volume string, symbol string")
    topic = Layout(workdir).price_topic
    sent = replay_dead_letters(letters.union(letters), topic, CLOCK, "a", corrections)
    assert sorted(r.close for r in sent.collect()) == [3.0, 6.0, 8.0]
    assert topic.read(spark).count() == 3
