"""Laws the jobs must keep, checked on the odd and smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from stockroom.operators import merges, posting
from stockroom.operators.ledger import balances_from_ledger
from stockroom.plans import posting_jobs, versioned_jobs
from stockroom.sources.tables import Tables


def _validations(t, types=None):
    return posting.post_validations(t.operation_requests, t.operations, t.operation_lines,
                                    t.stock_balances, t.stock_ledger, types)


def _per_product(df):
    return {r.product_id: r.q for r in df.groupBy("product_id")
            .agg(F.sum("quantity").alias("q")).collect()}


def test_transfers_conserve_product_totals(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    result = _validations(t, ("internal",))
    assert result.ledger.count() > 0
    before, after = _per_product(t.stock_balances), _per_product(result.balances)
    assert all(after.get(p, 0) == before.get(p, 0) for p in set(before) | set(after))


@pytest.mark.parametrize("types", [None, ("delivery",), ("adjustment",)])
def test_balance_change_equals_ledger_legs(spark, data_dir, types):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    result = _validations(t, types)
    implied = {(r.product_id, r.location_id): r.quantity
               for r in balances_from_ledger(result.ledger).collect()}
    before = {(r.product_id, r.location_id): r.quantity for r in t.stock_balances.collect()}
    after = {(r.product_id, r.location_id): r.quantity for r in result.balances.collect()}
    change = {k: after[k] - before.get(k, 0) for k in after if after[k] != before.get(k, 0)}
    assert change == {k: v for k, v in implied.items() if v != 0}


@pytest.mark.parametrize("job", [posting_jobs.post_deliveries, posting_jobs.adjust_stock,
                                 versioned_jobs.process_operation_requests])
def test_results_do_not_depend_on_partitioning(spark, data_dir, job):
    root = os.path.join(data_dir, "odd")
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append({tuple(r) for r in job(spark, root).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_master_data_merges_are_idempotent(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    once = merges.upsert_warehouses(t.warehouses, t.catalog_requests).table
    twice = merges.upsert_warehouses(once, t.catalog_requests).table
    assert {tuple(r) for r in once.collect()} == {tuple(r) for r in twice.collect()}
    cats = merges.ensure_categories(t.categories, t.catalog_requests).table
    again = merges.ensure_categories(cats, t.catalog_requests)
    assert again.outcomes.where(F.col("outcome") == "created").count() == 0


def test_importing_twice_imports_nothing(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    first = merges.import_operations(t.operations, t.operation_lines, t.operation_requests)
    ops = t.operations.unionByName(first.headers)
    lines = t.operation_lines.unionByName(first.lines)
    second = merges.import_operations(ops, lines, t.operation_requests)
    assert first.outcomes.where(F.col("outcome") == "imported").count() > 0
    assert second.outcomes.where(F.col("outcome") == "imported").count() == 0
