"""Ordered posting jobs against a plain serial replay of the same requests."""

import os

import pytest

from serial_model import serial_adjustments, serial_request_log, serial_validations
from stockroom.operators.posting import adjust_stock, post_validations
from stockroom.operators.request_log import process_operation_requests
from stockroom.plans import posting_jobs as pj
from stockroom.plans import versioned_jobs
from stockroom.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,types", [
    (pj.post_deliveries, ("delivery",)),
    (pj.post_transfers, ("internal",)),
    (pj.post_adjustments, ("adjustment",)),
    (pj.validate_operations, None),
])
def test_validations_equal_serial_replay(spark, data_dir, folder, job, types):
    root = os.path.join(data_dir, folder)
    got = {r.seq: (r.operation_id, r.outcome, r.lines_posted)
           for r in job(spark, root).collect()}
    assert got == serial_validations(root, types)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adjust_stock_equals_serial_replay(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.seq: (r.outcome, r.product_id, r.location_id, r.delta, r.current_quantity)
           for r in pj.adjust_stock(spark, root).collect()}
    assert got == serial_adjustments(root)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_request_log_equals_serial_replay(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.seq: (r.action, r.operation_id, r.outcome, r.lines_posted)
           for r in versioned_jobs.process_operation_requests(spark, root).collect()}
    expected = serial_request_log(root)
    diff = {k: (got.get(k), expected.get(k)) for k in set(got) | set(expected)
            if got.get(k) != expected.get(k)}
    assert not diff, list(diff.items())[:5]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("chunk_rows", [1, 3, 50])
def test_split_chains_equal_serial_replay(spark, data_dir, folder, chunk_rows):
    root = os.path.join(data_dir, folder)
    t = Tables(spark, root)
    result = adjust_stock(t.adjustment_requests, t.products, t.locations, t.stock_balances,
                          t.stock_ledger, chunk_rows=chunk_rows)
    got = {r.seq: (r.outcome, r.product_id, r.location_id, r.delta, r.current_quantity)
           for r in result.outcomes.collect()}
    assert got == serial_adjustments(root)


@pytest.mark.parametrize("types", [("delivery",), ("adjustment",), ("receipt", "delivery")])
@pytest.mark.parametrize("chunk_rows", [1, 4])
def test_split_posting_chains_equal_serial_replay(spark, data_dir, types, chunk_rows):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    result = post_validations(t.operation_requests, t.operations, t.operation_lines,
                              t.stock_balances, t.stock_ledger, types, chunk_rows=chunk_rows)
    got = {r.seq: (r.operation_id, r.outcome, r.lines_posted) for r in result.outcomes.collect()}
    assert got == serial_validations(root, types)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_request_log_equals_serial_replay(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    t = Tables(spark, root)
    result = process_operation_requests(t.operation_requests, t.operations, t.operation_lines,
                                        t.stock_balances, t.stock_ledger, chunk_rows=3)
    got = {r.seq: (r.action, r.operation_id, r.outcome, r.lines_posted)
           for r in result.outcomes.collect()}
    assert got == serial_request_log(root)
