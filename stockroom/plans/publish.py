"""Jobs that write their results: new table versions, side outputs and exports.

Every job that changes inventory state applies one request log to the newest
committed snapshot version and commits the next version with the new
tables, the appended ledger part and its per-request report (rejected
requests keep their reason).  A version lists the requests served up to it by
any job.  So a job that serves one kind of request does not hold the others
back, and neither a rerun after a stop nor another job for the same log
applies a request again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import ledger as led
from stockroom.operators import accounts, backlog, merges, posting, quality
from stockroom.operators.fields import validate_records
from stockroom.operators.operations import nest_operation_lines
from stockroom.plans.document_loads import entries_by_reference
from stockroom.plans.versioned_jobs import STATE_TABLES, open_requests
from stockroom.session import materialize, scratch_path
from stockroom.sources.documents import export_json
from stockroom.sources.snapshots import SERVED, SnapshotStore
from stockroom.sources.tables import Tables, scan_table

def _open(spark: SparkSession, root: str, base: str) -> tuple[SnapshotStore, int, Tables]:
    store = SnapshotStore(spark, base)
    store.start_from(root, STATE_TABLES)
    version, _ = store.latest()
    return store, version, store.tables(version)


def _commit(store: SnapshotStore, version: int, job: str,
            replace: dict[str, DataFrame] | None = None,
            append: dict[str, DataFrame] | None = None,
            reports: dict[str, DataFrame] | None = None,
            served: dict[str, DataFrame] | None = None, last: int = -1) -> int:
    """Write and commit the next version; ``served`` has the requests that it serves by log."""
    new = version + 1
    paths = store.paths(version)
    for name, df in (replace or {}).items():
        store.replace(paths, new, name, df)
    for name, df in (append or {}).items():
        paths[name] = paths.get(name, []) + [store.write_table(new, name, df)]
    for name, df in (reports or {}).items():
        paths[f"report_{name}"] = [store.write_table(new, f"report_{name}", df)]
    if served:
        paths[SERVED] = paths.get(SERVED, []) + [store.write_served(new, served)]
    store.commit(new, {job: last}, paths)
    return new


def run_adjustments(spark: SparkSession, root: str, base: str) -> int | None:
    """Apply new manual adjustment requests: ledger rows, balances, outcomes."""
    store, version, t = _open(spark, root, base)
    todo, _ = open_requests(store, version, "adjustment_requests", scan_table(spark, root, "adjustment_requests"))
    if todo.isEmpty():
        return None
    result = posting.adjust_stock(todo, t.products, t.locations, t.stock_balances,
                                  t.stock_ledger)
    return _commit(store, version, "adjustments",
                   replace={"stock_balances": result.balances},
                   append={"stock_ledger": result.ledger},
                   reports={"adjustments": result.outcomes}, served={"adjustment_requests": todo})


def _operation_requests(spark: SparkSession, root: str, store: SnapshotStore, version: int, action: str):
    """Requests of one action that no job has served, and operations whose validation was tried."""
    todo, tried = open_requests(store, version, "operation_requests", scan_table(spark, root, "operation_requests"))
    return todo.where(F.col("action") == action), tried


def run_validations(spark: SparkSession, root: str, base: str,
                    types: tuple[str, ...] | None = None) -> int | None:
    """Post new validation requests: ledger rows, balances, statuses, outcomes.

    Only the first validation of an operation is tried, whichever job tries it.  With
    ``types``, requests for operations of other types are left for another run.
    """
    store, version, t = _open(spark, root, base)
    todo, tried = _operation_requests(spark, root, store, version, "validate")
    todo = todo.where("operation_id is not null").join(tried, "operation_id", "left_anti")
    if types:
        wanted = t.operations.where(F.col("operation_type").isin(*types)).select(F.col("id").alias("operation_id"))
        todo = todo.join(wanted, "operation_id", "left_semi")
    if todo.isEmpty():
        return None
    result = posting.post_validations(todo, t.operations, t.operation_lines,
                                      t.stock_balances, t.stock_ledger, types)
    return _commit(store, version, "validations",
                   replace={"stock_balances": result.balances, "operations": result.operations},
                   append={"stock_ledger": result.ledger},
                   reports={"validations": result.outcomes}, served={"operation_requests": todo})


def run_status_changes(spark: SparkSession, root: str, base: str) -> int | None:
    """Apply new status change requests to the operations table."""
    store, version, t = _open(spark, root, base)
    todo, _ = _operation_requests(spark, root, store, version, "status")
    if todo.isEmpty():
        return None
    result = merges.set_operation_status(t.operations, todo)
    return _commit(store, version, "status changes",
                   replace={"operations": result.operations},
                   reports={"status_changes": result.outcomes}, served={"operation_requests": todo})


def run_operation_creates(spark: SparkSession, root: str, base: str,
                          import_mode: bool = False) -> int | None:
    """Append headers and lines of new create requests (import skips known codes)."""
    store, version, t = _open(spark, root, base)
    todo, _ = _operation_requests(spark, root, store, version, "create")
    if todo.isEmpty():
        return None
    load = merges.import_operations if import_mode else merges.create_operations
    result = load(t.operations, t.operation_lines, todo)
    job = "imports" if import_mode else "creates"
    return _commit(store, version, job,
                   append={"operations": result.headers, "operation_lines": result.lines},
                   reports={job: result.outcomes}, served={"operation_requests": todo})


def run_catalog_load(spark: SparkSession, root: str, base: str) -> int | None:
    """Apply new catalogue requests of every entity as one version."""
    store, version, t = _open(spark, root, base)
    todo, _ = open_requests(store, version, "catalog_requests", scan_table(spark, root, "catalog_requests"))
    if todo.isEmpty():
        return None
    result = backlog.apply_catalog_requests(t, todo)
    return _commit(store, version, "catalogue", replace=result.tables, append={"stock_ledger": result.ledger},
                   reports={"catalog": backlog.catalog_outcomes(todo, [result.outcomes])}, served={"catalog_requests": todo})


def run_account_import(spark: SparkSession, root: str, base: str) -> int | None:
    """Import new rows of the folder's users table; the accepted ones form the store's users.

    Rejected rows are kept with their reason in the version's report.  Accounts
    accepted by earlier runs keep their login id and email.
    """
    job = "accounts"
    store, version, t = _open(spark, root, base)
    done = store.applied(job)
    users = scan_table(spark, root, "users").where(F.col("id") > done)
    last = users.agg(F.max("id")).first()[0]
    if last is None:
        return None
    # Before the first import the store still shows the rows to be imported.
    held = t.users.where(F.lit(done >= 0))
    decided = materialize(accounts.import_accounts(held.unionByName(users)), "accounts")
    accepted = decided.where(F.col("outcome") == "accepted").select("id", "login_id", "email", "role").distinct()
    details = held.unionByName(users).drop("login_id", "email", "role").dropDuplicates(["id"])
    return _commit(store, version, job,
                   replace={"users": accepted.join(details, "id")},
                   reports={"accounts": decided.where(F.col("id") > done)}, last=last)


def run_ledger_backfill(spark: SparkSession, root: str, base: str) -> int | None:
    """Append the ledger entries missing under their reference code; balances stay as they are."""
    store, version, t = _open(spark, root, base)
    result = merges.backfill_ledger(t.stock_ledger, t.operations, entries_by_reference(t))
    added = materialize(result.ledger, "backfill")
    if added.isEmpty():
        return None
    return _commit(store, version, "backfill", append={"stock_ledger": added},
                   reports={"backfill": result.outcomes})


def run_request_backlog(spark: SparkSession, root: str, base: str) -> int | None:
    """Apply everything new in the catalogue, adjustment and operation logs as one version."""
    store, version, t = _open(spark, root, base)
    todo, tried = {}, None
    for log in ("catalog_requests", "adjustment_requests", "operation_requests"):
        todo[log], tried = open_requests(store, version, log, scan_table(spark, root, log))
    if all(requests.isEmpty() for requests in todo.values()):
        return None
    result = backlog.apply_backlog(t, *todo.values(), tried_before=tried)
    return _commit(store, version, "backlog", replace=result.tables, append={"stock_ledger": result.ledger},
                   reports={"backlog": result.outcomes}, served=todo)


def apply_request_backlog(spark: SparkSession, root: str) -> DataFrame:
    """The nightly run over all three logs, published in a fresh store; one outcome per request."""
    base = scratch_path(spark, "backlog")
    version = run_request_backlog(spark, root, base)
    if version is None:
        return spark.createDataFrame([], "log string, seq bigint, outcome string")
    return spark.read.parquet(*SnapshotStore(spark, base).paths(version)["report_backlog"])


def run_data_quality_audit(spark: SparkSession, root: str, out: str) -> int:
    """Write each check's detail, the summary, and violating rows apart from clean rows.

    Every run is a new version of the audit folder; the commit is written
    last, so readers see either the previous audit or this one as a whole.
    """
    t = Tables(spark, root)
    tables = {name: t.scan(name) for name in STATE_TABLES}
    unique = quality.unique_key_violations(tables)
    orphans = quality.orphan_references(tables)
    constraints = quality.constraint_violations(tables)
    store = SnapshotStore(spark, out)
    latest = store.latest()
    new = 0 if latest is None else latest[0] + 1
    paths = {
        "unique": [store.write_table(new, "unique", unique)],
        "orphan": [store.write_table(new, "orphan", orphans)],
        "constraint": [store.write_table(new, "constraint", constraints)],
        "summary": [store.write_table(new, "summary",
                                      quality.audit_summary(unique, orphans, constraints))],
    }
    for name, df in tables.items():
        tagged = quality.tag_violations(name, df, tables)
        paths[f"quarantine_{name}"] = [store.write_table(
            new, f"quarantine_{name}", tagged.where(F.size("rules") > 0))]
        paths[f"clean_{name}"] = [store.write_table(
            new, f"clean_{name}", tagged.where(F.size("rules") == 0).drop("rules"))]
    store.commit(new, {"audit": -1}, paths)
    return new


def export_operation_documents(spark: SparkSession, root: str, out: str) -> None:
    """Write every operation with its nested lines as JSON lines, nulls kept."""
    t = Tables(spark, root)
    docs = nest_operation_lines(t.operations, t.operation_lines).drop("created_by")
    export_json(docs, out)


def ingest_ledger_feed(spark: SparkSession, root: str, target: str, quarantine: str) -> None:
    """Append well-formed new ledger ids to a month-partitioned ledger; quarantine the rest.

    Ids already in the target or the quarantine are skipped, so a rerun or a
    restart after a stop appends no id twice.
    """
    feed = led.unique_entries(Tables(spark, root).stock_ledger)
    for path in (target, quarantine):
        try:
            seen = spark.read.parquet(path).select("id")
        except Exception as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            continue
        feed = feed.join(seen, "id", "left_anti")
    ok = led.well_formed(F.col("move_type"))
    led.month_partitioned(feed.where(ok)).write.mode("append").partitionBy("month") \
        .parquet(target)
    feed.where(~ok).withColumn("reason", led.malformed_reason(F.col("move_type"))) \
        .write.mode("append").parquet(quarantine)


def split_requests(spark: SparkSession, root: str, name: str, out: str) -> None:
    """Write valid rows and rejected rows (with their issues) of a log to separate outputs.

    ``name`` is 'catalog_requests', 'operation_requests' or 'users'.
    """
    entity = {"catalog_requests": "catalog_request", "operation_requests": "operation_request",
              "users": "account"}[name]
    valid, rejected = validate_records(scan_table(spark, root, name), entity)
    valid.write.mode("overwrite").parquet(f"{out}/valid")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
