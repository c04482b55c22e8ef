"""Streaming sources and replay-safe sinks.

Sources are folders of Parquet files read with the table's declared schema.
Sinks write each micro-batch into its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a restart replaces its own output
instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockroom.sources.schemas import SCHEMAS


def table_pattern(root: str, name: str) -> str:
    """Where ``read_stream`` finds one of several tables under ``root``, be it a file or a folder of files.

    Spark refuses to stream from the plain path of a single file, but takes a pattern that matches it.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``folder``.

    ``glob`` selects the files (default: every file, as in a folder written by
    Spark).  For a table among others in one folder, ``folder`` is its ``table_pattern``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_writer(path: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None):
    """foreachBatch function writing batch n to ``path/batch_id=n`` (overwrite)."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = prepare(df, batch_id) if prepare else df
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All written micro-batch outputs, with their ``batch_id`` partition column."""
    return spark.read.parquet(path)
