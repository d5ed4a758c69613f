"""Merge-on-read upserts for plain Parquet, whose cost scales with the changes rather than the table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martwright.frames import estimate_size_bytes, union_all
from martwright.storage.warehouse import StoredTable, Warehouse

# Compact the table once the pending changes reach this fraction of its size.
_COMPACTION_THRESHOLD = 0.25


class KeyedTable:
    """A base table with one row per key, plus a ``<name>_changes`` table of upserts pending compaction.

    ``deduplicate`` reduces its input to one row per key. Its result must not depend on row order
    or on whether some of the rows have already been deduplicated.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: StructType | str,
        deduplicate: Callable[[DataFrame], DataFrame],
    ):
        self._warehouse = warehouse
        self._fold = deduplicate
        self._name = name
        self._changes_name = f"{name}_changes"
        warehouse.declare(self._name, columns)
        warehouse.declare(self._changes_name, columns)

    def read(self) -> DataFrame:
        """Return the current row for each key, including pending changes."""
        base_df = self._warehouse.read(self._name)
        changes_table = self._warehouse.find(self._changes_name)
        return (
            self._fold(union_all([base_df, self._warehouse.read(changes_table)]))
            if changes_table.versions
            else base_df
        )

    def upsert(self, changes_df: DataFrame, *extra_tables: StoredTable) -> None:
        """Insert new keys and update existing ones. ``extra_tables`` in the same schema are published atomically too."""
        warehouse = self._warehouse
        base_df = warehouse.read(self._name)
        pending_df = warehouse.read(self._changes_name)
        if estimate_size_bytes(
            pending_df
        ) < _COMPACTION_THRESHOLD * estimate_size_bytes(base_df):
            staged_tables = [
                warehouse.appended(
                    warehouse.write(self._changes_name, self._fold(changes_df))
                )
            ]
        else:
            compacted_table = warehouse.write(
                self._name, self._fold(union_all([base_df, pending_df, changes_df]))
            )
            staged_tables = [
                compacted_table,
                StoredTable(self._changes_name, compacted_table.columns),
            ]
        warehouse.publish(*staged_tables, *extra_tables)
