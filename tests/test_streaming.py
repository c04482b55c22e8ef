"""Streams equal their batch forms, across micro-batches and after a restart."""

import os
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from demo import BEANS, FORK, LOFT, QUAY, SHELF, adjustment_row, at, request_row, write_demo
from oracle import assert_matches_sql
from stockroom.operators.ledger import balances_from_ledger
from stockroom.plans import posting_jobs, publish, stream_jobs, versioned_jobs
from stockroom.sources.snapshots import SnapshotStore
from stockroom.sources.tables import Tables
from stockroom.streaming import adjustments, alerts, balances


def _split(src: str, folder: str, key: str, parts: int, extra_copies: bool = False) -> list[str]:
    """Write a table as several files ordered by ``key``; return the file paths."""
    table = pq.read_table(src).sort_by(key)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        piece = table.slice(i * step, step)
        if extra_copies and i > 0:
            # Replay the first rows of the previous piece: copies arriving in a later batch.
            replay = pq.read_table(paths[-1]).slice(0, 5).cast(piece.schema)
            piece = pa.concat_tables([piece, replay])
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def test_stream_balances_restart(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    source = tmp_path / "ledger"
    staged = tmp_path / "staged"
    source.mkdir()
    staged.mkdir()
    files = _split(os.path.join(root, "stock_ledger.parquet"), str(staged), "id", 3,
                   extra_copies=True)
    for path in files[:2]:
        os.link(path, source / os.path.basename(path))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    balances.start_balance_stream(spark, str(source), sink, ckpt,
                                  max_files_per_trigger=1).awaitTermination()
    os.link(files[2], source / os.path.basename(files[2]))
    balances.start_balance_stream(spark, str(source), sink, ckpt,
                                  max_files_per_trigger=1).awaitTermination()
    got = {tuple(r) for r in balances.current_balances(spark, ckpt).collect()}
    expected = {tuple(r) for r in balances_from_ledger(
        Tables(spark, root).stock_ledger).collect()}
    assert got == expected
    assert spark.read.parquet(sink).select("batch_id").distinct().count() == 3


def test_stream_adjust_stock_restart(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    source = tmp_path / "requests"
    staged = tmp_path / "staged"
    source.mkdir()
    staged.mkdir()
    files = _split(os.path.join(root, "adjustment_requests.parquet"), str(staged), "seq", 3)
    t = Tables(spark, root)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        adjustments.start_adjustment_stream(
            spark, str(source), out, ckpt, t.products, t.locations, t.stock_balances,
            t.stock_ledger, max_files_per_trigger=1, merge_every=2).awaitTermination()

    os.link(files[0], source / os.path.basename(files[0]))
    run()
    for path in files[1:]:
        os.link(path, source / os.path.basename(path))
    run()
    got = {tuple(r) for r in adjustments.adjustment_results(spark, out).collect()}
    expected = {tuple(r) for r in posting_jobs.adjust_stock(spark, root).collect()}
    assert got == expected
    ledger = spark.read.parquet(f"{out}/ledger")
    accepted = sum(1 for r in got if r[1] == "accepted")
    assert ledger.count() == accepted
    assert ledger.select("id").distinct().count() == accepted
    first_id = ledger.agg({"id": "min"}).first()[0]
    last_id = ledger.agg({"id": "max"}).first()[0]
    stored_max = pq.read_table(os.path.join(root, "stock_ledger.parquet")).column("id")
    assert first_id == pc.max(stored_max).as_py() + 1
    assert last_id - first_id + 1 == accepted


def test_stream_alerts_restart(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    source, staged = tmp_path / "ledger", tmp_path / "staged"
    source.mkdir()
    staged.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    files = _split(os.path.join(root, "stock_ledger.parquet"), str(staged), "id", 5, extra_copies=True)
    for part in (files[:2], files[2:]):
        for path in part:
            os.link(path, source / os.path.basename(path))
        alerts.start_alert_stream(spark, str(source), out, ckpt, Tables(spark, root).products,
                                  max_files_per_trigger=1, merge_every=2).awaitTermination()
    assert_matches_sql(alerts.raised_alerts(spark, out), root, stream_jobs.STREAM_LOW_STOCK_ALERTS_SQL)


def test_alerts_in_small_slots(spark, data_dir, monkeypatch):
    monkeypatch.setattr(alerts, "SLOT_IDS", 7)
    root = os.path.join(data_dir, "odd")
    assert_matches_sql(stream_jobs.stream_low_stock_alerts(spark, root), root, stream_jobs.STREAM_LOW_STOCK_ALERTS_SQL)


def test_stream_validations_leave_the_store_of_the_batch_job(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    source = tmp_path / "requests"
    source.mkdir()
    files = _split(os.path.join(root, "operation_requests.parquet"), str(source), "seq", 3)
    streamed, whole = str(tmp_path / "streamed"), str(tmp_path / "whole")
    versioned_jobs.start_validation_stream(spark, str(source), root, streamed, str(tmp_path / "ckpt"),
                                           max_files_per_trigger=1, merge_after=1).awaitTermination()
    publish.run_validations(spark, root, whole)
    stores = [SnapshotStore(spark, base) for base in (streamed, whole)]
    versions = [store.latest()[0] for store in stores]
    assert versions == [len(files), 1]
    assert stores[0].paths(1)["changed_operations"] and "changed_operations" not in stores[0].paths(2)
    found, expected = (store.tables(version) for store, version in zip(stores, versions))
    for name in ("operations", "stock_balances", "stock_ledger"):
        rows, others = (set(map(tuple, tables.scan(name).collect())) for tables in (found, expected))
        assert rows == others, name


def test_adjustments_stream_from_a_folder_of_files(spark, tmp_path):
    root = write_demo(spark, str(tmp_path), adjustment_requests=[
        adjustment_row(1, "1", "1", "-4"), adjustment_row(2, "1", "1", "-6"), adjustment_row(3, "9", "1", "1")])
    found = stream_jobs.stream_adjust_stock(spark, root).collect()
    assert len(found) == 3 and set(found) == set(posting_jobs.adjust_stock(spark, root).collect())


def test_balances_stream_from_a_folder_of_files(spark, tmp_path):
    root = write_demo(spark, str(tmp_path))
    found = {tuple(row) for row in stream_jobs.stream_balances(spark, root).collect()}
    assert found == {(FORK, SHELF, D("3")), (BEANS, LOFT, D("-1"))}


def test_alerts_stream_from_a_folder_of_files(spark, tmp_path):
    root = write_demo(spark, str(tmp_path), stock_ledger=[
        (1, None, BEANS, "receipt", None, QUAY, D("10"), None, 7, at(60)),
        (2, None, BEANS, "delivery", QUAY, None, D("-5"), None, 7, at(61))])
    found = stream_jobs.stream_low_stock_alerts(spark, root).collect()
    assert [tuple(row) for row in found] == [(2, BEANS, QUAY, D("5"), D("6"))]


def test_validations_stream_from_a_folder_of_files(spark, tmp_path):
    root = write_demo(spark, str(tmp_path), operation_requests=[request_row(1, action="validate", operation_id=1)])
    found = versioned_jobs.stream_validate_operations(spark, root).collect()
    assert [(row.seq, row.outcome, row.lines_posted) for row in found] == [(1, "validated", 1)]
