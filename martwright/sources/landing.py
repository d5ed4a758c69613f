"""Load landing files as rows with ``file_path`` (``folder/name``) and ``modified_at`` columns.

Files stored in a table include their ``content``. Files on a filesystem have ``length`` and
``location`` instead, and are opened only by the task that decodes them.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import create_literal_df
from martwright.sources.staged import table_path
from martwright.storage.files import Location
from martwright.storage.scratch import spilled
from martwright.storage.task_files import resolve_filesystem

LANDING_TABLE = "landing_files"
LANDING_SCHEMA = "file_path string, modified_at timestamp_ntz, content binary"

_LISTING_SCHEMA = "file_path string, millis bigint, length bigint"
_CHECKSUM_FILE_PATTERN = r"(\\A|/)[.][^/]+[.]crc\\z"


def landing_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the source's ``landing_files`` table if it exists, otherwise list the files in its folders."""
    return (
        read_landing_table(spark, source)
        if has_landing_table(spark, source)
        else list_folder_files(spark, source)
    )


def has_landing_table(spark: SparkSession, source: str) -> bool:
    """Return whether the source has a ``landing_files`` table."""
    return Location(spark, table_path(source, LANDING_TABLE)).exists()


def read_landing_table(spark: SparkSession, source: str) -> DataFrame:
    """Read the files stored in the source's ``landing_files`` table."""
    return spark.read.schema(LANDING_SCHEMA).parquet(table_path(source, LANDING_TABLE))


def list_folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's files, excluding Hadoop checksum files. Each subfolder is listed by one task.

    Spark's built-in listing would skip empty files and names that start with a dot or an underscore.
    """
    if not (location := Location(spark, folder)).exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    root = location.qualified()

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        """Replace each folder entry, identified by a null length, with the folder's contents."""

        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = resolve_filesystem(root)
            for batch in batches:
                yield batch.filter(batch["length"].is_valid())
                for path in (
                    batch["file_path"].filter(batch["length"].is_null()).to_pylist()
                ):
                    file_infos = filesystem.get_file_info(
                        fs.FileSelector(
                            f"{base_path}/{path}".rstrip("/"), recursive=recursive
                        )
                    )
                    paths = [info.path[len(base_path) + 1 :] for info in file_infos]
                    mtimes_ms = [
                        (info.mtime_ns or 0) // 1_000_000 for info in file_infos
                    ]
                    lengths = [
                        info.size if info.is_file else None for info in file_infos
                    ]
                    yield pa.record_batch(
                        [paths, mtimes_ms, lengths], schema=batch.schema
                    )

        return entries_df.mapInArrow(expand_batches, _LISTING_SCHEMA)

    top_level_df = expand_folders(
        create_literal_df(spark, [("", None, None)], _LISTING_SCHEMA), recursive=False
    )
    entries_df = expand_folders(
        top_level_df.repartition(spark.sparkContext.defaultParallelism), recursive=True
    )
    return spilled(
        entries_df.filter(
            f"length is not null and file_path not rlike '{_CHECKSUM_FILE_PATTERN}'"
        )
        .selectExpr(
            "file_path",
            f"{_utc_timestamp_sql('millis * 1000')} as modified_at",
            "length",
        )
        .withColumn("location", F.concat(F.lit(f"{root}/"), "file_path"))
    )


def as_landing_files(binary_files_df: DataFrame, root: Location) -> DataFrame:
    """Convert Spark ``binaryFile`` rows to the ``list_folder_files`` schema without reading file content."""
    return binary_files_df.selectExpr(
        f"substring(path, {len(root.qualified()) + 2}) as file_path",
        f"{_utc_timestamp_sql('unix_micros(modificationTime)')} as modified_at",
        "length",
        "path as location",
    )


def _utc_timestamp_sql(microseconds: str) -> str:
    return f"timestampadd(microsecond, {microseconds}, timestamp_ntz '1970-01-01')"
