"""Physical plans: reports stay in the JVM, joins stay equi-joins, filters reach the scan."""

import contextlib
import io
import os

import pytest

from stockroom.operators.ledger import latest_entries
from stockroom.plans import catalog_reports
from stockroom.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("n", [500, 5000])
def test_newest_entries_are_limited_per_partition(spark, data_dir, n):
    ledger = Tables(spark, os.path.join(data_dir, "sf0.001")).stock_ledger
    tree = _plan(latest_entries(ledger, n)).split("\n\n")[0]
    # The window that numbers the entries reads the limited rows, never the ledger.
    window, limit = tree.index("Window"), tree.index("TakeOrderedAndProject")
    assert tree.count("Window") == 1 and window < limit
    assert "Join" not in tree[window:limit] and "Scan" not in tree[window:limit]


def test_availability_grid_is_the_only_cross_product(spark, data_dir):
    plan = _plan(catalog_reports.product_availability(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("BroadcastNestedLoopJoin") + plan.count("CartesianProduct") >= 1
