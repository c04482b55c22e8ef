"""Run one job over a folder of tables and write its result.

    python -m stockroom low_stock_products /data/inventory --out /data/reports/reorder
    python -m stockroom --list

Jobs are the ``(spark, root)`` functions of the ``stockroom.plans`` modules.
Results are written as Parquet (or JSON lines with ``--format json``); with
no ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from stockroom.plans import (
    account_reports,
    catalog_reports,
    document_loads,
    ledger_reports,
    master_data,
    movement_reports,
    operation_reports,
    posting_jobs,
    quality_reports,
    stock_reports,
    stream_jobs,
    versioned_jobs,
)
from stockroom.session import build_session
from stockroom.sources.documents import export_json

MODULES = (stock_reports, movement_reports, operation_reports, catalog_reports, ledger_reports, quality_reports,
           account_reports, master_data, document_loads, posting_jobs, stream_jobs,
           versioned_jobs)


def jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params == ["spark", "root"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="stockroom", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder with one Parquet table per name")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing folder")
    spark = build_session(args.master)
    result = available[args.job](spark, args.root)
    if not args.out:
        result.show(20, truncate=False)
    elif args.format == "json":
        export_json(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
