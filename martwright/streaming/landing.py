"""Continuous ingestion of landing files."""

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_concurrently
from martwright.feeds.ingest import Delivery
from martwright.feeds.layer import RAW_LAYER, TABLE_KEY, FeedLayer
from martwright.frames import create_literal_df
from martwright.sources.landing import list_folder_files, has_landing_table
from martwright.storage.scratch import release_spilled, spilled
from martwright.storage.warehouse import StoredTable
from martwright.streaming.runner import StreamJob

UNREADABLE_FILES_TABLE = f"{RAW_LAYER}.unreadable_files"
SWEPT_FILES_TABLE = f"{RAW_LAYER}.swept_files"

_LISTING_SCHEMA = "schema_name string, table_name string, source_file string, modified_at timestamp_ntz, row_count bigint"
_SKIPPED_BY_SPARK_FILTER = "length = 0 or file_path rlike '(^|/)[._]'"


def stream_landing_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest a trusted source's landing files into the raw layer as they arrive, and list the layer's tables.

    When several files map to the same table, the most recently modified one is used, regardless of
    arrival order. Unreadable files are logged in ``raw_feeds.unreadable_files``. Each batch's rows,
    tables and errors are published atomically with its batch ID, so each file is loaded exactly once.

    When streaming from a directory, Spark processes each path only once. It skips empty files and names
    starting with a dot or an underscore, so those are loaded in a final pass after the stream catches up.
    """
    job = StreamJob(spark, source, output, "landing_files")
    warehouse = job.warehouse
    raw_layer = FeedLayer(job.warehouse, RAW_LAYER)

    def load_batch(
        files_df: DataFrame, batch_id: int, *extra_tables: StoredTable
    ) -> None:
        delivery = Delivery.decode(files_df, allow_pickle=True)
        tables_df = delivery.latest_tables()
        if raw_layer.exists():
            tables_df = spilled(
                _filter_newer_than_stored(tables_df, raw_layer.tables())
            )
        rows_df = delivery.feeds(tables_df).rows
        unreadable_df = delivery.files.filter("error is not null").select(
            "file_path", "modified_at", "error"
        )
        staged_rows, staged_errors = run_concurrently(
            spark,
            lambda: raw_layer.write_rows(rows_df),
            lambda: warehouse.write(
                UNREADABLE_FILES_TABLE, unreadable_df, batch=batch_id
            ),
        )
        raw_layer.publish(
            tables_df, staged_rows, warehouse.appended(staged_errors), *extra_tables
        )
        release_spilled(rows_df, tables_df)

    def load_batch_if_new(files_df: DataFrame, batch_id: int) -> None:
        if not job.has_stored(UNREADABLE_FILES_TABLE, batch_id):
            load_batch(files_df, batch_id)

    job.for_each_batch(job.follow_landing_files(), load_batch_if_new)
    if not has_landing_table(spark, source):
        warehouse.declare(SWEPT_FILES_TABLE, "file_path string")
        skipped_df = list_folder_files(spark, source).filter(_SKIPPED_BY_SPARK_FILTER)
        skipped_df = skipped_df.join(
            warehouse.read(SWEPT_FILES_TABLE), "file_path", "left_anti"
        )
        if not skipped_df.isEmpty():
            staged_paths = warehouse.appended(
                warehouse.write(SWEPT_FILES_TABLE, skipped_df.select("file_path"))
            )
            load_batch(skipped_df, job.last_batch(UNREADABLE_FILES_TABLE), staged_paths)
    empty_df = create_literal_df(spark, [], _LISTING_SCHEMA)
    return (
        raw_layer.tables().select(empty_df.columns) if raw_layer.exists() else empty_df
    )


def _filter_newer_than_stored(tables_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    stored_files_df = stored_df.selectExpr(
        *TABLE_KEY, "struct(modified_at, file_path) as holder"
    )
    joined_df = tables_df.join(stored_files_df, TABLE_KEY, "left")
    return joined_df.filter(
        "holder is null or struct(modified_at, file_path) > holder"
    ).drop("holder")
