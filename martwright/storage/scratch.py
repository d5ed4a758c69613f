"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from martwright.session import is_local_mode
from martwright.storage.files import Location

# Zstandard compresses the digits in IDs, which Snappy cannot. Spark decides whether to broadcast a table
# from its file size, so these Parquet options are unsuitable for lookup tables.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_scratch_root_lock = threading.Lock()
# Spill directories this process has written and not yet deleted, keyed by their unique names.
_spilled_folders: dict[str, str] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Without that setting a local session gets a temporary folder, and a cluster gets an error,
    because its executors would not share one.
    """
    sc = spark.sparkContext
    with _scratch_root_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
            if checkpoint_dir is None and not is_local_mode(spark):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="martwright-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and row order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def spilled(
    rows: DataFrame, partition_by: str | None = None, *, compact: bool = False
) -> DataFrame:
    """Materialize a DataFrame as Parquet in the scratch directory and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics,
    which determine the join strategy.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.options(**COMPRESSION_OPTIONS if compact else {}).parquet(
        path, partitionBy=partition_by
    )
    _spilled_folders[path.rpartition("/")[2]] = path
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def release_spilled(*dfs: DataFrame) -> None:
    """Delete the spilled tables these DataFrames read. Call only after all downstream results are written."""
    for df in dfs:
        for dir_name in {
            segment for file in df.inputFiles() for segment in file.split("/")
        } & _spilled_folders.keys():
            Location(df.sparkSession, _spilled_folders.pop(dir_name)).remove()


def remove_spilled(spark: SparkSession) -> None:
    """Delete all directories ``spilled`` wrote in this process. DataFrames that read them become unusable."""
    while _spilled_folders:
        Location(spark, _spilled_folders.popitem()[1]).remove()
