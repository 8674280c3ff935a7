import os

from pyspark.sql import functions as F


from barworks.operators import validation as V
from barworks.operators.cleaning import build_silver
from barworks.operators.messages import to_bronze
from barworks.operators.metrics import monthly_metrics
from barworks.plans import jobs
from barworks.plans.refresh import Layout, publish_and_build
from barworks.schemas import BRONZE, GOLD, SILVER
from barworks.sources.layers import read_layer
from fixtures import CLOCK, EDGE_GOLD, edge_rows, write_edge_csv


def gold_rows(df):
    return sorted(tuple(r) for r in df.select(*GOLD.fieldNames()).collect())


def test_verdicts_on_edge_csv(spark):
    verdicts = V.verdicts(edge_rows(spark)).collect()
    errors = [r.error for r in verdicts]
    assert errors[:11] == [None] * 11
    assert errors[11] == "Symbol must be string, got null"
    assert errors[12] == "Data validation failed: open"
    assert errors[13] == errors[14] == "Data validation failed: volume"
    summary = V.summary(V.check_rows(edge_rows(spark))).first()
    assert (summary.total, summary.sent, summary.failed) == (15, 11, 4)


def test_missing_column_rejects_every_row(spark):
    rows = edge_rows(spark).drop("high")
    errors = {r.error for r in V.verdicts(rows).collect()}
    assert errors == {"Missing field: high"}


def test_dead_letters_keep_original_text(spark):
    letters = V.dead_letters(V.check_rows(edge_rows(spark)), CLOCK).collect()
    assert len(letters) == 4
    assert letters[1].open == "abc" and letters[1].timestamp == "2026-06-01T12:00:00.123456+00:00"
    assert letters[3].volume == "inf"


def test_published_rows_truncate_volume_and_keep_null_prices(spark):
    pub = V.published_rows(V.check_rows(edge_rows(spark)), CLOCK).collect()
    assert len(pub) == 11
    assert pub[1].volume == 2001 and pub[8].volume == 0
    assert pub[9].open is None and pub[0].source == "csv_file"


def test_edge_csv_through_topic_bronze_silver_gold(spark, workdir):
    csv = write_edge_csv(os.path.join(workdir, "bars.csv"))
    layout = Layout(os.path.join(workdir, "deploy"))
    counts = publish_and_build(spark, layout, csv, "run-1", clock=CLOCK)
    assert counts["publish"]["total"] == 15 and counts["publish"]["sent"] == 11 and counts["publish"]["failed"] == 4
    assert read_layer(spark, layout.bronze, BRONZE).count() == 11
    assert read_layer(spark, layout.silver, SILVER).count() == 5
    assert gold_rows(read_layer(spark, layout.gold, GOLD)) == sorted(EDGE_GOLD)
    # publishing the same file again (a new run) doubles bronze but not silver
    counts = publish_and_build(spark, layout, csv, "run-2", clock=CLOCK)
    assert read_layer(spark, layout.bronze, BRONZE).count() == 22
    assert read_layer(spark, layout.silver, SILVER).count() == 5
    assert gold_rows(read_layer(spark, layout.gold, GOLD)) == sorted(EDGE_GOLD)
    # retrying a committed run sends nothing
    again = jobs.job_publish(spark, csv, layout.price_topic, layout.dead_letter_topic, "run-2", CLOCK)
    assert again.counts["sent"] == 0 and layout.price_topic.read(spark).count() == 22


def test_keep_undated_adds_a_null_month(spark, workdir):
    csv = write_edge_csv(os.path.join(workdir, "bars.csv"))
    layout = Layout(os.path.join(workdir, "deploy"))
    jobs.job_publish(spark, csv, layout.price_topic, layout.dead_letter_topic, "run", CLOCK)
    bronze = to_bronze(layout.price_topic.read(spark))
    gold = gold_rows(monthly_metrics(build_silver(bronze, keep_undated=True)))
    assert ("DDD", None, 2.0, 2.0, 1.0, 10, 1.0, 1.0) in gold
    assert len(gold) == 5


def test_later_invalid_correction_never_displaces_a_valid_bar(spark):
    from fixtures import message, topic_rows

    payloads = [message(close=10.5), message(close=0.0), message(close=float("nan"))]
    silver = build_silver(to_bronze(topic_rows(spark, payloads))).collect()
    assert len(silver) == 1 and silver[0].close == 10.5


def test_latest_arrival_wins(spark):
    from fixtures import message, topic_rows

    payloads = [message(close=11.0), message(close=10.0, processed_at="2026-01-02T00:00:00+00:00")]
    silver = build_silver(to_bronze(topic_rows(spark, payloads))).collect()
    assert silver[0].close == 10.0  # second message has the later broker time


def test_results_do_not_depend_on_partitioning(spark, workdir):
    from fixtures import message, topic_rows

    payloads = [message(date=f"2024-01-{d:02d}", close=10 + d / 8, symbol=s) for d in range(1, 29) for s in ("A", "B")]
    records = topic_rows(spark, payloads)
    one = gold_rows(monthly_metrics(build_silver(to_bronze(records.coalesce(1)))))
    many = gold_rows(monthly_metrics(build_silver(to_bronze(records.repartition(7)))))
    assert one == many


def test_missing_history_is_empty_but_missing_publish_input_fails(spark, workdir):
    import pytest

    from barworks.operators.history import typed_history
    from barworks.sources.files import read_history_text

    assert typed_history(read_history_text(spark, os.path.join(workdir, "absent.csv"))).count() == 0
    layout = Layout(os.path.join(workdir, "deploy"))
    with pytest.raises(Exception):
        jobs.job_publish(spark, os.path.join(workdir, "absent.csv"), layout.price_topic, layout.dead_letter_topic, "r")


def test_plain_doubles_stay_within_a_cent_of_exact(spark, data_root):
    from barworks.plans import queries as q

    sf = os.path.join(data_root, "sf0.01")
    exact = {(r.symbol, r.month): r for r in q.topic_to_monthly_metrics(spark, sf).collect()}
    plain = {(r.symbol, r.month): r for r in q.gold_plain_doubles(spark, sf).collect()}
    assert exact.keys() == plain.keys()
    for key, e in exact.items():
        p = plain[key]
        assert e.max_high == p.max_high and e.min_low == p.min_low
        assert abs(e.avg_volume - p.avg_volume) <= 1
        for c in ("avg_close", "net_price_change", "avg_daily_range"):
            a, b = getattr(e, c), getattr(p, c)
            assert abs(a - b) <= max(0.01 + 1e-9, 0.001 * abs(a)), (key, c, a, b)


def test_large_rows_are_published(spark, workdir):
    rows = edge_rows(spark).limit(1).withColumn("date", F.repeat(F.lit("9"), 2_000_000))
    layout = Layout(os.path.join(workdir, "deploy"))
    report = jobs.job_publish(spark, rows, layout.price_topic, layout.dead_letter_topic, "large", CLOCK)
    assert report.counts["sent"] == layout.price_topic.read(spark).count() == 1


def test_metrics_of_very_large_prices(spark):
    from barworks.operators.cleaning import build_silver
    from barworks.operators.messages import to_bronze
    from barworks.operators.metrics import monthly_metrics
    from fixtures import message, topic_rows

    payloads = [message(date="2024-01-02", symbol="AAA", close=10.375)]
    for symbol, price in (("B", 1e17), ("C", 1e21), ("D", 1e300)):
        payloads += [
            message(date=f"2024-01-0{d}", symbol=symbol, open=1.0, high=price, low=1.0, close=price) for d in (2, 3)
        ]
    gold = {r.symbol: r for r in monthly_metrics(build_silver(to_bronze(topic_rows(spark, payloads)))).collect()}
    assert gold["AAA"].avg_close == 10.38
    for symbol, price in (("B", 1e17), ("C", 1e21), ("D", 1e300)):
        r = gold[symbol]
        assert (r.avg_close, r.max_high, r.min_low) == (price, price, 1.0)
        assert abs(r.avg_daily_range / price - 1) < 1e-9 and abs(r.net_price_change / price - 2) < 1e-9


def test_csv_columns_bind_by_header_name(spark, workdir):
    from barworks.sources.files import read_csv_text

    path = os.path.join(workdir, "reordered.csv")
    with open(path, "w") as fh:
        fh.write("symbol,volume,close,low,high,open,date,venue\n")
        fh.write("AAA,1000.0,10.5,9.5,10.75,10.0,2024-01-02,MAIN\n")
        fh.write(",1000.0,10.5,9.5,10.75,10.0,2024-01-02,MAIN\n")
    checked = V.check_rows(read_csv_text(spark, path)).collect()
    assert checked[0].error is None and checked[0]._open == 10.0 and checked[0]._volume == 1000
    assert checked[1].error == "Symbol must be string, got null"


def test_replay_republishes_letters_that_pass_now(spark, workdir):
    import json

    from barworks.operators.reconcile import replay_dead_letters
    from barworks.sources.topics import FileTopic
    from fixtures import topic_rows

    # made-up dead letters for the test: a send timeout with valid fields, a bad open, a NaN symbol
    letters = [
        json.dumps({"date": "2024-01-02", "open": 10.0, "high": 11.0, "low": 9.0, "close": 10.5, "volume": 100.0,
                    "symbol": "AAA", "error": "send timed out", "timestamp": "2026-01-01T00:00:00+00:00"}),
        json.dumps({"date": "2024-01-03", "open": "abc", "high": "11.0", "low": "9.0", "close": "10.5",
                    "volume": "100.0", "symbol": "AAA", "error": "Data validation failed: open",
                    "timestamp": "2026-01-01T00:00:00+00:00"}),
        '{"date": "2024-01-04", "open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0, "volume": 1.0, "symbol": NaN, '
        '"error": "Symbol must be string", "timestamp": "2026-01-01T00:00:00+00:00"}',
    ]
    records = topic_rows(spark, letters)
    topic = FileTopic("daily_bars", os.path.join(workdir, "topic"))
    sent = replay_dead_letters(records, topic, CLOCK, "first").collect()
    assert [(r.symbol, r.date, r.volume) for r in sent] == [("AAA", "2024-01-02", 100)]
    fixes = spark.createDataFrame([(1, 0, 1, CLOCK, "2024-01-03", "10.0", "11.0", "9.0", "10.5", "100.0", "AAA")],
                                  "fix_id long, dead_partition int, dead_offset long, corrected_at timestamp, date string, "
                                  "open string, high string, low string, close string, volume string, symbol string")
    fixed = replay_dead_letters(records, topic, CLOCK, corrections=fixes, run_id="fixed").collect()
    assert sorted(r.date for r in fixed) == ["2024-01-02", "2024-01-03"]
    assert topic.read(spark).count() == 3
    assert replay_dead_letters(records, topic, CLOCK, "first").count() == 0  # already in the topic
