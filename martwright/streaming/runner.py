"""Shared support for streaming jobs: reading source tables as streams and processing all available data.

Each job checkpoints its offsets and state under its output path. When restarted with the same
output, it resumes from the checkpoint and reads only new files.

No job sets a watermark, because rows may arrive years late and must still count exactly once. State
therefore grows with the number of distinct keys, so it is stored on disk in RocksDB, not on the heap.
"""

import math
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.frames import estimate_size_bytes, count_input_files
from martwright.session import is_local_mode, get_shuffle_partitions
from martwright.sources.landing import (
    LANDING_SCHEMA,
    LANDING_TABLE,
    as_landing_files,
    has_landing_table,
)
from martwright.sources.staged import STAGED_SCHEMAS, table_path
from martwright.storage.files import Location
from martwright.storage.keyed_table import KeyedTable
from martwright.storage.warehouse import Warehouse

LIVE_SCHEMA = "live"

_SCHEMAS = {**STAGED_SCHEMAS, LANDING_TABLE: LANDING_SCHEMA}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_REPLAY_FILE_BYTES = 32 << 20

# Split a backlog into at least this many micro-batches, or more if they would be too large for the cluster.
# This limits the work lost on an interruption and how many duplicates of a row reach one task at once.
_TARGET_BATCH_COUNT = 3
_BATCH_BYTES_PER_TASK = 64 << 20

# Applied to each streaming query unless the session already sets them.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_query_start_lock = threading.Lock()


class StreamJob:
    """A named streaming job that reads from a source and writes to an output warehouse."""

    def __init__(self, spark: SparkSession, source: str, output: str | None, name: str):
        self.spark = spark
        self.source = source
        self.warehouse = Warehouse(spark, output)
        self.table = f"{LIVE_SCHEMA}.{name}"
        self._folder = f"{self.warehouse.root}/_streams/{name}"

    def follow(self, table: str) -> DataFrame:
        """Read a source table as a file stream, using its declared schema."""
        input_location = Location(self.spark, table_path(self.source, table))
        if not input_location.is_folder():
            input_location = self._replay(input_location, table)
        return self._files_under(input_location.path, "parquet", _SCHEMAS[table])

    def follow_landing_files(self) -> DataFrame:
        """Stream landing files from the source's landing table if it has one, otherwise from its directories."""
        if has_landing_table(self.spark, self.source):
            return self.follow(LANDING_TABLE)
        files_df = self._files_under(
            self.source, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
        return as_landing_files(files_df, Location(self.spark, self.source))

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``handler`` on every available micro-batch. The last batch may be reprocessed after a restart."""
        self._catch_up(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(handler)
        )

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append each micro-batch to the job's table exactly once, and return the table."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Even a replayed batch must be evaluated so that the state store is updated.
            staged_table = self.warehouse.write(self.table, batch_df, batch=batch_id)
            if not self.has_stored(self.table, batch_id):
                self.warehouse.publish(self.warehouse.appended(staged_table))

        self.warehouse.declare(self.table, stream_df.schema)
        self.for_each_batch(stream_df, append_batch)
        return self.warehouse.read(self.table)

    def keep_counts(self, counts_df: DataFrame) -> DataFrame:
        """Upsert the running counts updated by each micro-batch, using the first column as the key."""
        table = KeyedTable(
            self.warehouse, self.table, counts_df.schema, _get_latest_counts
        )
        self.for_each_batch(
            counts_df, lambda batch_df, _: table.upsert(batch_df), "update"
        )
        return table.read()

    def has_stored(self, table: str, batch_id: int) -> bool:
        """Return whether a batch has already been published to a table."""
        return self.last_batch(table) >= batch_id

    def last_batch(self, table: str) -> int:
        """Return the ID of the last batch published to a table, or -1 if there is none."""
        stored_table = self.warehouse.find(table)
        return stored_table.notes.get("batch", -1) if stored_table else -1

    def _files_under(
        self, path: str, file_format: str, schema: str, **options
    ) -> DataFrame:
        existing_df = self.spark.read.load(path, file_format, schema, **options)
        num_batches = max(
            _TARGET_BATCH_COUNT,
            estimate_size_bytes(existing_df)
            // (_BATCH_BYTES_PER_TASK * get_shuffle_partitions(self.spark)),
        )
        files_per_batch = max(
            math.ceil(count_input_files(existing_df) / num_batches), 1
        )
        return self.spark.readStream.load(
            path, file_format, schema, maxFilesPerTrigger=files_per_batch, **options
        )

    def _replay(self, file: Location, table: str) -> Location:
        """Split a single-file table into several files, because a file cannot span micro-batches."""
        replay_dir = Location(self.spark, f"{self._folder}/{table}")
        size_bytes = file.size()
        marker_file = replay_dir / f"_{size_bytes}-{file.modified_millis()}.json"
        if not marker_file.exists():
            df = self.spark.read.schema(_SCHEMAS[table]).parquet(file.path)
            num_partitions = _TARGET_BATCH_COUNT * math.ceil(
                size_bytes / _TARGET_BATCH_COUNT / _REPLAY_FILE_BYTES
            )
            df.repartition(num_partitions, *df.columns).write.mode("append").parquet(
                replay_dir.path
            )
            marker_file.create_json({"copied": file.path})
        return replay_dir

    def _catch_up(self, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self._folder}/progress"
        ).trigger(availableNow=True)
        defaults = dict(_STATE_STORE_DEFAULTS)
        if is_local_mode(self.spark):
            # Each shuffle partition has its own state stores, so Spark's default of 200 is excessive in local mode.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        # A query copies the session config when it starts, so the defaults can be unset immediately afterwards.
        with _query_start_lock:
            unset_keys = [
                key for key in defaults if self.spark.conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    self.spark.conf.set(key, defaults[key])
                query = writer.start()
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_live_counts(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the current rows of a table maintained by ``keep_counts``, such as ``live.daily_orders``."""
    return KeyedTable(
        warehouse, name, warehouse.read(name).schema, _get_latest_counts
    ).read()


def _get_latest_counts(rows: DataFrame) -> DataFrame:
    """Return the latest counts per key. Counts never decrease, so the max is the latest and replays are idempotent."""
    key_column, *count_columns = rows.columns
    return rows.groupBy(key_column).agg(
        *(F.max(name).alias(name) for name in count_columns)
    )
