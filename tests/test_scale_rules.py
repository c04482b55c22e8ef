"""Numbering over many partitions, account imports against a plain loop, and resumed logs."""

import os
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from demo import operation, request_row, write_demo
from stockroom.operators.accounts import import_accounts
from stockroom.operators.keys import number_rows
from stockroom.operators.merges import backfill_ledger, import_operations
from stockroom.operators.quality import repeated_keys, tag_violations
from stockroom.operators.request_log import process_operation_requests
from stockroom.plans import publish
from stockroom.plans.versioned_jobs import run_request_log
from stockroom.sources.snapshots import SnapshotStore
from stockroom.sources.tables import Tables


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_every_row_gets_one_number(spark, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        wide = spark.range(400_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 140).alias("filler"))
        found = number_rows(wide, ["key"]).agg(F.count("position"), F.countDistinct("position"), F.min("position"),
                                               F.max("position")).first()
        assert tuple(found) == (400_000, 400_000, 1, 400_000)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def _accounts(spark, keys):
    rows = [(number, f"login_{login}", "A Name", f"m{email}@example.org", None, None)
            for number, (login, email) in enumerate(keys, 1)]
    return spark.createDataFrame(rows, "id bigint, login_id string, full_name string, email string, role string, "
                                       "created_at timestamp_ntz")


def _import_one_by_one(keys):
    logins, emails, outcomes = set(), set(), []
    for login, email in keys:
        outcome = "duplicate_login" if login in logins else "duplicate_email" if email in emails else "accepted"
        if outcome == "accepted":
            logins.add(login)
            emails.add(email)
        outcomes.append(outcome)
    return outcomes


@pytest.mark.parametrize("keys", [
    [("a", 1), ("a", 2), ("c", 2), ("c", 1)],
    [(random.Random(place).choice("abcdef"), random.Random(place + 99).randint(1, 6)) for place in range(40)],
    [("x" * (1 + place // 2), (place + 1) // 2) for place in range(12)] + [("x", 1), ("z", 0), ("z", 99)],  # each decides the next
    [("a", place) for place in range(30)] + [("b", 3), ("c", 3)],
])
def test_accounts_like_a_plain_loop(spark, keys):
    found = import_accounts(_accounts(spark, keys)).orderBy("id").collect()
    assert [row.outcome for row in found] == _import_one_by_one(keys)


def test_second_import_adds_nothing(spark, tmp_path):
    t = Tables(spark, write_demo(spark, str(tmp_path), operation_requests=[
        request_row(1, action="create", operation_type="receipt", reference_code=""),
        request_row(2, action="create", operation_type="receipt", reference_code=None)]))
    first = import_operations(t.operations, t.operation_lines, t.operation_requests)
    assert {row.outcome for row in first.outcomes.collect()} == {"imported"}
    again = import_operations(t.operations.unionByName(first.headers), t.operation_lines, t.operation_requests)
    assert {row.outcome for row in again.outcomes.collect()} == {"skipped"}


def test_duplicates_with_nulls_and_bars(spark):
    rows = spark.createDataFrame([("k|1", "x", None), ("k|1", None, "x"), ("k", "1", None)],
                                 "name string, one string, other string")
    assert [(row["name"], row.row_count) for row in repeated_keys(rows, ["name"]).collect()] == [("k|1", 2)]
    named = spark.createDataFrame([(1, "a|b", "2025-01-01"), (2, "a|b", "2025-01-01"), (3, "a", "2025-01-01")],
                                  "id bigint, name string, created_at string")
    tagged = {row.id: row.rules for row in tag_violations("categories", named).collect()}
    assert tagged == {1: ["duplicate_name"], 2: ["duplicate_name"], 3: []}


def test_jobs_of_one_log_do_not_hold_each_other_back(spark, tmp_path):
    root = write_demo(spark, str(tmp_path / "shop"), operation_requests=[
        request_row(1, action="status", operation_id=2, status="ready"), request_row(2, action="validate", operation_id=1)])
    base = str(tmp_path / "store")
    assert publish.run_status_changes(spark, root, base) == 1
    assert publish.run_validations(spark, root, base) == 2
    assert publish.run_validations(spark, root, base) is None
    states = {row.id: row.status for row in SnapshotStore(spark, base).tables(2).operations.collect()}
    assert (states[1], states[2]) == ("done", "ready")


def test_resumed_log_tries_an_operation_once(spark, tmp_path):
    """A delivery that was short stays untried although stock has come in since."""
    short = dict(operations=[operation(1, "delivery", "ready", source=1), operation(2, "receipt", "ready", target=1)],
                 operation_lines=[(1, 1, 1, D("12")), (2, 2, 1, D("7"))])
    log = [request_row(1, action="validate", operation_id=1), request_row(2, action="validate", operation_id=2),
           request_row(3, action="validate", operation_id=1)]
    base = str(tmp_path / "store")
    run_request_log(spark, write_demo(spark, str(tmp_path / "day1"), operation_requests=log[:2], **short), base)
    run_request_log(spark, write_demo(spark, str(tmp_path / "day2"), operation_requests=log, **short), base)
    last = spark.read.parquet(os.path.join(base, "outcomes", "version=2")).collect()
    assert [(row.seq, row.outcome) for row in last] == [(3, "repeated")]


def test_new_entries_of_a_log_are_worked_out_once(spark, tmp_path, capsys):
    """The ledger and the balances read the same written entries."""
    t = Tables(spark, write_demo(spark, str(tmp_path), operation_requests=[request_row(1, action="validate", operation_id=2)],
                                 operations=[operation(2, "receipt", "ready", target=1)], operation_lines=[(2, 2, 1, D("7"))]))
    result = process_operation_requests(t.operation_requests, t.operations, t.operation_lines, t.stock_balances, t.stock_ledger)
    assert [row.quantity for row in result.ledger.collect()] == [D("7.00")]
    capsys.readouterr()
    result.ledger.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Join" not in plan


def test_copies_of_an_entry_are_backfilled_once(spark, tmp_path):
    t = Tables(spark, write_demo(spark, str(tmp_path)))
    ops = t.operations.withColumn("reference_code", F.lit("R-1"))
    entries = t.stock_ledger.withColumn("source_id", F.col("id")).withColumn("reference_code", F.lit("R-1")).drop("id", "operation_id")
    found = backfill_ledger(t.stock_ledger, ops, entries.union(entries))
    assert sorted(map(tuple, found.outcomes.collect())) == [(1, 1, "added"), (2, 1, "added")]
    assert sorted(row.id for row in found.ledger.collect()) == [3, 4]
