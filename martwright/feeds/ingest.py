"""Ingest landing files as raw tables, one table per file, named after the file."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import run_concurrently
from martwright.feeds.layer import RAW_LAYER, TABLE_KEY, FeedLayer, Feeds
from martwright.frames import is_small
from martwright.functions.naming import (
    SOURCE_FILE,
    extract_file_name,
    to_raw_schema_name,
    table_name_of,
)
from martwright.operators.joins import lookup_join
from martwright.sources.decoding import (
    ALL_SUFFIXES,
    DATA_ROW_FILTER,
    FILE_RECORD_FILTER,
    PICKLE_SUFFIXES,
    decode_files,
)
from martwright.sources.landing import landing_files
from martwright.storage.scratch import spilled
from martwright.storage.warehouse import Warehouse

FILE_LOG_TABLE = f"{RAW_LAYER}.files"
FOLDER_LOG_TABLE = f"{RAW_LAYER}.folders"
STRICT_SUFFIXES = tuple(suffix for suffix in ALL_SUFFIXES if suffix != "pkl")

_MAX_FOLDERS_IN_ERROR = 20


class UnreadableFileError(Exception):
    """Raised when a strict load encounters an unreadable file."""


@dataclass(frozen=True)
class Delivery:
    """Decoded landing files: ``files`` has one metadata row per file, and ``rows`` has the readable files' data."""

    files: DataFrame
    rows: DataFrame

    @classmethod
    def decode(
        cls,
        files: DataFrame,
        suffixes: Sequence[str] = ALL_SUFFIXES,
        *,
        allow_pickle: bool = False,
        **options,
    ) -> "Delivery":
        """Decode each file once, passing ``options`` to ``decode_files``. Pickles are skipped unless allowed."""
        suffixes = [
            suffix
            for suffix in suffixes
            if allow_pickle or suffix not in PICKLE_SUFFIXES
        ]
        records = spilled(
            decode_files(files, suffixes, allow_pickle=allow_pickle, **options)
        )
        file_metadata = (
            records.filter(FILE_RECORD_FILTER)
            .drop("row_no", "cells")
            .withColumns(derive_name_columns())
        )
        return cls(
            file_metadata,
            records.filter(DATA_ROW_FILTER).select("file_path", "row_no", "cells"),
        )

    def latest_tables(self) -> DataFrame:
        """Return the metadata of the most recently modified readable file for each table."""
        metadata = F.struct(
            "file_path", SOURCE_FILE, "modified_at", "columns", "row_count"
        )
        latest = F.max_by(metadata, F.struct("modified_at", "file_path")).alias(
            "latest"
        )
        return (
            self.files.filter("row_count is not null")
            .groupBy(TABLE_KEY)
            .agg(latest)
            .select(*TABLE_KEY, "latest.*")
        )

    def feeds(self, tables: DataFrame) -> Feeds:
        """Return the given subset of ``latest_tables`` together with its rows."""
        excluded_files = (
            self.files.filter("row_count > 0")
            .select("file_path")
            .join(tables, "file_path", "left_anti")
        )
        if not is_small(excluded_files):
            # Few files are usually excluded. Materialise them so Spark knows their size and can broadcast, not shuffle all rows.
            excluded_files = spilled(excluded_files)
        return Feeds(
            tables,
            self.rows.join(excluded_files, "file_path", "left_anti").withColumns(
                derive_name_columns()
            ),
        )

    def fates(self, loaded_tables: DataFrame) -> DataFrame:
        """Return the load status of each file, given the tables that were loaded."""
        loaded_files = loaded_tables.select(
            *TABLE_KEY, F.col("file_path").alias("winner")
        )
        return lookup_join(self.files, loaded_files, TABLE_KEY).selectExpr(
            "file_path",
            *TABLE_KEY,
            """case when error is not null then 'unreadable'
                    when row_count is null then 'skipped'
                    when file_path = winner then 'loaded'
                    when winner is null then 'withheld'
                    else 'replaced' end as status""",
            "if(file_path = winner, row_count, null) as row_count",
            "if(file_path = winner, size(columns) + 1L, null) as column_count",
            "error",
        )


def derive_name_columns() -> dict[str, Column]:
    """Derive the schema name, table name and source file columns from ``file_path``."""
    file_name = extract_file_name("file_path")
    return {
        "schema_name": to_raw_schema_name("file_path"),
        "table_name": table_name_of(file_name),
        SOURCE_FILE: file_name,
    }


def ingest_tolerantly(
    files: DataFrame,
    warehouse: Warehouse,
    *,
    allow_pickle: bool = False,
    keep_others: bool = True,
) -> DataFrame:
    """Load every readable file into the raw layer, and return the persisted log of all files.

    Existing tables with the same name are overwritten. Other existing tables are retained if ``keep_others`` is set.
    """
    delivery = Delivery.decode(files, allow_pickle=allow_pickle)
    _load_raw_layer(delivery, delivery.latest_tables(), warehouse, keep_others)
    return warehouse.read(FILE_LOG_TABLE)


def ingest_strictly(
    files: DataFrame,
    warehouse: Warehouse,
    *,
    allow_pickle: bool = False,
    raise_errors: bool = True,
) -> DataFrame:
    """Load each department folder on an all-or-nothing basis, and return the persisted folder log.

    A folder with an unreadable file adds nothing to the raw layer, so none of it reaches cleaning.
    The other folders are still loaded; failures are raised afterwards if ``raise_errors`` is set.
    """
    delivery = Delivery.decode(
        files.filter("contains(file_path, '/')"),
        STRICT_SUFFIXES,
        allow_pickle=allow_pickle,
    )
    folders = delivery.files.groupBy("schema_name").agg(
        F.expr(
            "min(struct(file_path, error)) filter (where error is not null) as failure"
        ),
        F.expr("count_if(error is null and row_count is null) as skipped_files"),
    )
    valid_folders = folders.filter("failure is null").select("schema_name")
    tables = spilled(
        lookup_join(delivery.latest_tables(), valid_folders, ["schema_name"], "inner")
    )
    totals = tables.groupBy("schema_name").agg(
        F.expr("count(*) as table_count"), F.expr("sum(row_count) as row_count")
    )
    folder_statuses = folders.join(totals, "schema_name", "left").selectExpr(
        "schema_name",
        "if(failure is null, 'loaded', 'failed') as status",
        "failure.file_path as first_unreadable",
        "skipped_files",
        "if(failure is null, coalesce(table_count, 0), null) as table_count",
        "if(failure is null, coalesce(row_count, 0), null) as row_count",
        "concat('cannot read ', failure.file_path, ': ', failure.error) as error",
    )
    _, written_log = run_concurrently(
        warehouse.spark,
        lambda: _load_raw_layer(delivery, tables, warehouse),
        lambda: warehouse.write(FOLDER_LOG_TABLE, folder_statuses),
    )
    warehouse.publish(written_log)
    folder_log = warehouse.read(written_log)
    if raise_errors and (
        failed_folders := folder_log.filter("status = 'failed'")
        .orderBy("schema_name")
        .take(_MAX_FOLDERS_IN_ERROR)
    ):
        raise UnreadableFileError(
            "; ".join(folder.error for folder in failed_folders)
            + f" (see {FOLDER_LOG_TABLE})"
        )
    return folder_log


def ingest_folders_tolerant(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load every supported file in a trusted landing area, including pickles, and return each file's status.

    The status is ``skipped`` (unsupported suffix or in a subfolder), ``unreadable``, ``replaced``
    (superseded by a newer file with the same table name) or ``loaded``. Failures are isolated per
    file, and their error messages are recorded in ``raw_feeds.files``.
    """
    return ingest_tolerantly(
        landing_files(spark, source), Warehouse(spark, output), allow_pickle=True
    ).drop("error")


def ingest_folders_strict(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a trusted landing area by folder, failing any folder that contains an unreadable file.

    Returns one row per folder. Error messages for failed folders are recorded in ``raw_feeds.folders``.
    """
    files = landing_files(spark, source)
    warehouse = Warehouse(spark, output)
    return ingest_strictly(
        files, warehouse, allow_pickle=True, raise_errors=False
    ).drop("error")


def _load_raw_layer(
    delivery: Delivery,
    tables: DataFrame,
    warehouse: Warehouse,
    keep_others: bool = True,
) -> None:
    raw_layer = FeedLayer(warehouse, RAW_LAYER)
    written_rows, written_log = run_concurrently(
        warehouse.spark,
        lambda: raw_layer.write_rows(delivery.feeds(tables).rows),
        lambda: warehouse.write(FILE_LOG_TABLE, delivery.fates(tables)),
    )
    raw_layer.publish(tables, written_rows, written_log, keep_others=keep_others)
