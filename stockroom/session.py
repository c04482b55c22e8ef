"""Spark session settings and the shared checkpoint folder.

The settings below matter at scale: adaptive execution re-plans joins from
runtime sizes (a broadcast only happens when the measured side is under the
threshold, otherwise a sort-merge join runs), splits skewed shuffle
partitions, and coalesces small ones; streaming state is kept in RocksDB.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (seen ledger ids, per-pair balances) never expires, so it
    # lives in RocksDB on local disk with changelogs in the checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "stockroom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that survives executor
    loss; the library never picks a machine-local folder itself.
    """
    return ensure_checkpoint_dir(spark).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared checkpoint folder.

    The folder comes from the session (``spark.checkpoint.dir``).  Only a
    local-mode session without one gets a private folder of its own, since a
    machine-local folder is never valid on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        root = tempfile.mkdtemp(prefix="stockroom-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def with_row_keys(df: DataFrame, label: str = "rows") -> tuple[DataFrame, str]:
    """``df`` with a number of its own for every row, and the name of that column.

    The rows are written once, so each keeps its number however often they are read.
    """
    key = "_row"
    while key.lower() in map(str.lower, df.columns):
        key += "_"
    return materialize(df.withColumn(key, F.monotonically_increasing_id()), label), key


def row_marks(numbers: DataFrame) -> DataFrame:
    """One bit for every row number in the only column of ``numbers``, in maps of 32,768 rows."""
    number = F.col(numbers.columns[0])
    return (numbers.select(F.bitmap_bucket_number(number).alias("bucket"), F.bitmap_bit_position(number).alias("place"))
            .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits")))


def marked_rows(rows: DataFrame, key: str, marks: DataFrame, marked: bool = True) -> DataFrame:
    """The ``rows`` of ``with_row_keys`` whose number is in ``marks``, or all others.

    Marks take a bit a row, so Spark sends them to the rows; a join by number would shuffle the rows.
    """
    place = F.bitmap_bit_position(rows[key])
    byte = F.conv(F.hex(F.substring(marks["bits"], (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    bit = F.coalesce(F.getbit(byte, (place % 8).cast("int")), F.lit(0))
    return (rows.join(marks, F.bitmap_bucket_number(rows[key]) == marks["bucket"], "left")
            .where(bit == int(marked)).select(*[rows[name] for name in rows.columns]))


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, so a lost executor never
    forces earlier rounds of an iterative job to rerun, but costs a single
    job: the plan is computed once and written, with no second pass.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    staged = _STAGED.get()
    if staged is not None:
        staged.append(path)
    return df.sparkSession.read.parquet(path)


#: Tables written by ``materialize`` since the innermost ``materialize_alone`` began.
_STAGED: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def materialize_alone(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Write what ``build`` returns, then remove the tables that it staged on the way.

    Only folders that ``materialize`` made during this call are removed.
    """
    outer = _STAGED.set([])
    try:
        result = build()
        # What the plan stages is known by now: writing it stages nothing more.
        staged = _STAGED.get()
    finally:
        _STAGED.reset(outer)
    written = materialize(result, label)
    spark = written.sparkSession
    for table in staged:
        path = spark._jvm.org.apache.hadoop.fs.Path(table)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return written
