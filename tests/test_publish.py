"""Jobs that write results: versions, reruns, exports, feed loads and the audit."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockroom.operators.ledger import ledger_legs
from stockroom.plans import account_reports, document_loads, posting_jobs, publish, versioned_jobs
from stockroom.sources.schemas import SCHEMAS
from stockroom.sources.snapshots import SnapshotStore
from stockroom.sources.tables import scan_table


def test_adjustments_publish_once(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    base = str(tmp_path / "store")
    first = publish.run_adjustments(spark, root, base)
    assert first == 1
    assert publish.run_adjustments(spark, root, base) is None
    store = SnapshotStore(spark, base)
    t = store.tables(1)
    report = spark.read.parquet(store.paths(1)["report_adjustments"][0])
    expected = {tuple(r) for r in posting_jobs.adjust_stock(spark, root).collect()}
    assert {tuple(r) for r in report.collect()} == expected
    accepted = sum(1 for r in expected if r[1] == "accepted")
    stored_ledger = pq.read_table(os.path.join(root, "stock_ledger.parquet")).num_rows
    assert t.stock_ledger.count() == stored_ledger + accepted
    moved = t.stock_balances.agg(F.sum("quantity")).first()[0] - spark.read.parquet(
        os.path.join(root, "stock_balances.parquet")).agg(F.sum("quantity")).first()[0]
    assert moved == sum(r[4] for r in expected if r[1] == "accepted")


def test_catalog_load_publishes_every_entity(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    base = str(tmp_path / "store")
    version = publish.run_catalog_load(spark, root, base)
    assert publish.run_catalog_load(spark, root, base) is None
    t = SnapshotStore(spark, base).tables(version)
    for name, key in (("warehouses", ["name"]), ("products", ["sku"]),
                      ("locations", ["warehouse_id", "name"])):
        df = t.scan(name)
        assert df.count() == df.select(*key).distinct().count()
        assert df.where(F.col("id").isNull()).count() == 0


def test_export_keeps_nulls_and_empty_lists(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "docs")
    publish.export_operation_documents(spark, root, out)
    publish.export_operation_documents(spark, root, out)
    docs = [json.loads(line) for name in os.listdir(out) if name.endswith(".json")
            for line in open(os.path.join(out, name))]
    ops = pq.read_table(os.path.join(root, "operations.parquet")).num_rows
    assert len(docs) == ops
    assert all("validated_at" in d and "lines" in d for d in docs)
    with_lines = {row.operation_id for row in scan_table(spark, root, "operation_lines").collect()}
    assert {d["id"] for d in docs if d["lines"]} == {d["id"] for d in docs} & with_lines


def test_feed_ingest_appends_each_id_once(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    target, quarantine = str(tmp_path / "ledger"), str(tmp_path / "quarantine")
    publish.ingest_ledger_feed(spark, root, target, quarantine)
    publish.ingest_ledger_feed(spark, root, target, quarantine)
    kept = spark.read.parquet(target)
    bad = spark.read.parquet(quarantine)
    distinct_ids = pq.read_table(os.path.join(root, "stock_ledger.parquet")).column("id")
    assert kept.count() + bad.count() == len(set(distinct_ids.to_pylist()))
    assert kept.select("id").distinct().count() == kept.count()


def test_audit_splits_rows(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    out = str(tmp_path / "audit")
    version = publish.run_data_quality_audit(spark, root, out)
    store = SnapshotStore(spark, out)
    paths = store.paths(version)
    for name in ("operations", "stock_ledger", "products"):
        q = spark.read.parquet(*paths[f"quarantine_{name}"])
        c = spark.read.parquet(*paths[f"clean_{name}"])
        total = spark.read.parquet(os.path.join(root, f"{name}.parquet")).count()
        assert q.count() + c.count() == total
    assert publish.run_data_quality_audit(spark, root, out) == version + 1


def test_request_split(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    out = str(tmp_path / "split")
    publish.split_requests(spark, root, "operation_requests", out)
    valid = spark.read.parquet(f"{out}/valid")
    rejected = spark.read.parquet(f"{out}/rejected")
    total = pq.read_table(os.path.join(root, "operation_requests.parquet")).num_rows
    assert valid.count() + rejected.count() == total
    assert rejected.where(F.size("issues") == 0).count() == 0


def test_append_rows_partitions_the_ledger(spark, data_dir, tmp_path):
    from stockroom.sources.tables import append_rows, scan_table
    root = os.path.join(data_dir, "sf0.001")
    ledger = scan_table(spark, root, "stock_ledger")
    append_rows(ledger, str(tmp_path), "stock_ledger")
    back = spark.read.parquet(str(tmp_path / "stock_ledger.parquet"))
    assert "month" in back.columns and back.count() == ledger.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accounts_are_imported_once(spark, data_dir, tmp_path, folder):
    root, base = os.path.join(data_dir, folder), str(tmp_path / "store")
    assert publish.run_account_import(spark, root, base) == 1
    assert publish.run_account_import(spark, root, base) is None
    store = SnapshotStore(spark, base)
    outcomes = {row.id: row.outcome for row in account_reports.import_accounts(spark, root).collect()}
    accepted = {key for key, outcome in outcomes.items() if outcome == "accepted"}
    assert sorted(row.id for row in store.tables(1).users.collect()) == sorted(accepted)
    report = spark.read.parquet(*store.paths(1)["report_accounts"])
    assert {row.id: row.outcome for row in report.collect()} == outcomes


def test_later_accounts_meet_those_imported_before(spark, tmp_path):
    def folder(name, rows):  # accounts made up for the test
        users = spark.createDataFrame(rows, "id bigint, login_id string, email string, full_name string")
        for field in SCHEMAS["users"].fields:
            if field.name not in users.columns:
                users = users.withColumn(field.name, F.lit(None).cast(field.dataType))
        users.write.parquet(str(tmp_path / name / "users.parquet"))
        return str(tmp_path / name)
    old = [(1, "first_one", "a@b.example", "First"), (2, "bad", "c@b.example", "Second")]
    new = [(3, "first_one", "d@b.example", "Third"), (4, "fourth_1", "A@b.example", "Fourth"),
           (5, "fifth_01", "c@b.example", "Fifth")]
    base = str(tmp_path / "store")
    publish.run_account_import(spark, folder("one", old), base)
    version = publish.run_account_import(spark, folder("two", old + new), base)
    store = SnapshotStore(spark, base)
    report = spark.read.parquet(*store.paths(version)["report_accounts"])
    assert {row.id: row.outcome for row in report.collect()} == {
        3: "duplicate_login", 4: "duplicate_email", 5: "accepted"}
    assert sorted(row.id for row in store.tables(version).users.collect()) == [1, 5]


def test_backfill_appends_once(spark, data_dir, tmp_path):
    root, base = os.path.join(data_dir, "sf0.01"), str(tmp_path / "store")
    added = document_loads.backfill_ledger(spark, root).where("outcome = 'added'").count()
    assert added and publish.run_ledger_backfill(spark, root, base) == 1
    assert publish.run_ledger_backfill(spark, root, base) is None
    before, after = (SnapshotStore(spark, base).tables(version) for version in (0, 1))
    assert after.stock_ledger.count() == before.stock_ledger.count() + added
    assert after.stock_balances.exceptAll(before.stock_balances).isEmpty()


JOBS = [publish.run_adjustments, lambda *at: publish.run_validations(*at, types=("delivery",)), publish.run_status_changes,
        publish.run_validations, publish.run_operation_creates, versioned_jobs.run_request_log, publish.run_catalog_load,
        publish.run_request_backlog]


@pytest.mark.parametrize("jobs", [JOBS, JOBS[::-1]], ids=["single jobs first", "whole backlog first"])
def test_jobs_on_one_store_serve_every_request_once(spark, data_dir, tmp_path, jobs):
    root, base = os.path.join(data_dir, "sf0.001"), str(tmp_path / "store")
    versions = [job(spark, root, base) for job in jobs]
    assert [version for version in versions if version] == list(range(1, 1 + sum(map(bool, versions))))
    assert [job(spark, root, base) for job in jobs] == [None] * len(jobs)
    store = SnapshotStore(spark, base)
    version, _ = store.latest()
    for log in ("adjustment_requests", "operation_requests", "catalog_requests"):
        served = [row.seq for row in store.served(version, log).collect()]
        assert sorted(served) == sorted(row.seq for row in scan_table(spark, root, log).select("seq").collect())
    before, after = store.tables(0), store.tables(version)
    added = after.stock_ledger.join(before.stock_ledger, "id", "left_anti")
    assert added.count() and added.select("id").distinct().count() == added.count()
    posted = added.where("operation_id is not null").groupBy("operation_id").count()
    lines = after.operation_lines.select("operation_id", "id").distinct().groupBy("operation_id").agg(F.count("*").alias("lines"))
    assert posted.join(lines, "operation_id").where("count > lines").isEmpty()

    def stock(balances):
        return {tuple(row) for row in balances.groupBy("product_id", "location_id").agg(F.sum("quantity").alias("q")).where("q <> 0").collect()}
    legs = ledger_legs(added).select("product_id", "location_id", "quantity")
    assert stock(after.stock_balances) == stock(before.stock_balances.select(*legs.columns).unionByName(legs))


def test_changed_operations_of_the_published_log(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    changed = {row.operation_id: row for row in versioned_jobs.publish_operation_log(spark, root).collect()}
    outcomes = versioned_jobs.process_operation_requests(spark, root).collect()
    assert {key for key, row in changed.items() if row.is_new} == {row.operation_id for row in outcomes if row.outcome == "created"}
    posted = {row.operation_id: row.lines_posted for row in outcomes if row.lines_posted}
    assert {key: row.entries_added for key, row in changed.items() if row.entries_added} == posted
    stored = {row.id: row for row in scan_table(spark, root, "operations").collect()}
    for key, row in changed.items():
        old = stored.get(key)
        assert row.old_status == (old.status if old else None) and row.line_count >= row.entries_added
        assert old is None or row.entries_added or (old.status, old.validated_at) != (row.new_status, row.validated_at)
