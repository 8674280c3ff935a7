"""Results must not depend on the session time zone or on ANSI mode."""

import math
import os

import pytest

from barworks.plans import queries as q
from barworks.sources.layers import new_run_dir

NAMES = ("topic_to_monthly_metrics", "silver_rejects", "csv_row_verdicts", "api_response_bars",
         "dead_letter_records", "out_of_order_messages", "stream_hourly_message_counts")


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple("NaN" if isinstance(x, float) and math.isnan(x) else
                         (x.isoformat() if hasattr(x, "isoformat") else x) for x in r))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("setting", [("spark.sql.session.timeZone", "America/New_York"),
                                     ("spark.sql.session.timeZone", "Asia/Kolkata"),
                                     ("spark.sql.ansi.enabled", "false")])
def test_results_do_not_depend_on_session_settings(spark, data_root, setting):
    sf = os.path.join(data_root, "sf0.001")
    key, value = setting
    before = spark.conf.get(key)
    tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        # compare instants as UTC text: collect in UTC, run the plan under the setting
        baseline = {n: _rows(getattr(q, n)(spark, sf)) for n in NAMES}
        spark.conf.set(key, value)
        changed = {}
        for n in NAMES:
            df = getattr(q, n)(spark, sf)
            path = os.path.join(new_run_dir(spark, "settings"), n)
            df.write.parquet(path)
            spark.conf.set("spark.sql.session.timeZone", tz)
            changed[n] = _rows(spark.read.parquet(path))
            spark.conf.set(key, value)
    finally:
        spark.conf.set(key, before)
        spark.conf.set("spark.sql.session.timeZone", tz)
    for n in NAMES:
        assert changed[n] == baseline[n], n
