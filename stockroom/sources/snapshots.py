"""Versioned snapshots of several tables that change together.

Parquet has no multi-table transactions, so a version is published by a
commit record written last: ``base/_commits/version=<n>`` lists the files
of every table in that version.  Readers only see committed versions, a
version's files are never rewritten once committed, and rewriting an
unfinished version (a replay after a crash) overwrites only its own folders.
A table that did not change keeps the files of its parent version; an
append-only table (the ledger) lists its parent's files plus the new part.
A version that changes few rows of a large table may store only these; readers
see them in place of the old rows, and from time to time they are merged.

A version also lists which requests have been served up to it, whichever job
served them: several jobs may work on one log and none repeats another's work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stockroom.sources.schemas import SCHEMAS
from stockroom.sources.tables import Tables, table_path


SERVED = "served_requests"


class SnapshotStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.base}/_commits")
        except AnalysisException:
            return None

    def latest(self) -> tuple[int, int] | None:
        """(version, last applied request seq) of the newest committed version."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.agg(F.max_by(F.struct("version", "applied_seq"), "version").alias("c")) \
            .first()["c"]
        return None if row is None else (row["version"], row["applied_seq"])

    def applied(self, log: str) -> int:
        """Largest seq of request log ``log`` applied by any committed version (-1: none)."""
        commits = self._commits()
        if commits is None or "log" not in commits.columns:
            return -1
        value = commits.where(F.col("log") == log).agg(F.max("applied_seq")).first()[0]
        return -1 if value is None else value

    def paths(self, version: int) -> dict[str, list[str]]:
        rows = self._commits().where(F.col("version") == version) \
            .select("table", "path").distinct().collect()
        out: dict[str, list[str]] = {}
        for r in rows:
            out.setdefault(r["table"], []).append(r["path"])
        return out

    def tables(self, version: int) -> Tables:
        return Tables(self.spark, paths=self.paths(version))

    def served(self, version: int, log: str) -> DataFrame:
        """``seq`` of the requests of ``log`` that any job has served up to a version."""
        parts = self.paths(version).get(SERVED)
        if not parts:
            return self.spark.createDataFrame([], "seq bigint")
        return self.spark.read.parquet(*parts).where(F.col("log") == log).select("seq")

    def write_served(self, version: int, served: dict[str, DataFrame]) -> str:
        """Write the requests (``seq``) that a version serves, by log."""
        return self.write_table(version, SERVED, reduce(DataFrame.unionByName, [
            requests.select(F.lit(log).alias("log"), F.col("seq").cast("bigint").alias("seq"))
            for log, requests in served.items()]))

    def commit(self, version: int, progress: dict[str, int], paths: dict[str, list[str]]) -> None:
        """Publish a version; ``progress`` gives the last applied seq of each request log."""
        rows = [(version, log, applied_seq, name, p) for log, applied_seq in progress.items()
                for name, ps in paths.items() for p in ps]
        (self.spark.createDataFrame(rows, "version long, log string, applied_seq long, "
                                          "table string, path string")
         .drop("version").coalesce(1).write.mode("overwrite")
         .parquet(f"{self.base}/_commits/version={version}"))

    def write_table(self, version: int, name: str, df: DataFrame) -> str:
        """Write one table of a version, cast to its declared schema when it has one."""
        path = f"{self.base}/v={version}/{name}.parquet"
        if name in SCHEMAS:
            df = df.select(*(F.col(f.name).cast(f.dataType).alias(f.name)
                             for f in SCHEMAS[name].fields))
        df.write.mode("overwrite").parquet(path)
        return path

    def replace(self, paths: dict[str, list[str]], version: int, name: str, df: DataFrame) -> None:
        """Write a whole table of a version and list it in ``paths``."""
        paths[name] = [self.write_table(version, name, df)]
        paths.pop(f"changed_{name}", None)

    def change(self, paths: dict[str, list[str]], version: int, name: str, rows: DataFrame,
               merge_after: int = 20) -> None:
        """Write only the rows of a table that are new or changed in a version and list them in ``paths``.

        With more than ``merge_after`` such parts the whole table is written instead.
        """
        part = f"changed_{name}"
        fields = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
        rows = rows.select(*fields, F.lit(version).cast("bigint").alias("_version"))
        paths[part] = [*paths.get(part, []), self.write_table(version, part, rows)]
        if len(paths[part]) > merge_after:
            self.replace(paths, version, name, Tables(self.spark, paths=paths).scan(name))

    def start_from(self, root: str, names: list[str]) -> None:
        """Version 0: the given folder's tables, referenced in place (no copy)."""
        if self.latest() is None:
            self.commit(0, {"": -1}, {name: [table_path(root, name)] for name in names})
