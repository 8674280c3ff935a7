"""Queries compared with DuckDB statements over the sf0.01 tables and the odd tables.

The odd tables are a small copy with nulls, repeated rows and repeated keys.
"""

import os

import pytest

from barworks.plans import queries as q
from barworks.plans.sql import ORACLES
from compare import differences

CHECKED = sorted(n for n in ORACLES if hasattr(q, n))
# Lazy plans over the tables (no stored layers), quick enough to run twice.
LAZY = [n for n in CHECKED if not n.startswith(("job_", "stream_", "monitor_", "csv_to_", "history_to", "responses_to",
                                                "layer_", "gold_preview", "silver_incremental", "gold_incremental"))]


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_statement(spark, data_root, name):
    sf = os.path.join(data_root, "sf0.01")
    assert differences(getattr(q, name)(spark, sf), sf, ORACLES[name]) == []


@pytest.mark.parametrize("name", LAZY)
def test_query_matches_statement_on_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert differences(getattr(q, name)(spark, odd), odd, ORACLES[name]) == []
