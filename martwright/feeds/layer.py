"""Storage for a large number of small tables whose schemas are only known from their files.

A landing area can hold millions of files, each a separate table, so one Spark job or directory per
table would not scale. A layer stores them all in two warehouse tables:

* ``<layer>.rows`` holds every table's rows as arrays of cells, partitioned by ``schema_name`` and
  sorted by ``table_name``, so that one table can be read without scanning the others.
* ``<layer>.tables`` is the catalog: each table's columns, row count and the version that holds its rows.

Replacing or dropping tables only rewrites the catalog; the rows of other tables are left untouched.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.frames import union_all
from martwright.functions.cells import NUMBER, TIME, cell_text
from martwright.functions.naming import SOURCE_FILE
from martwright.operators.joins import lookup_join
from martwright.storage.warehouse import VERSION_COLUMN, StoredTable, Warehouse

RAW_LAYER = "raw_feeds"
CLEANED_LAYER = "cleaned_feeds"
TABLE_KEY = ["schema_name", "table_name"]

# Approximate in-memory size of a row of named cells, relative to a plain row.
CELL_ROW_WEIGHT = 10


@dataclass(frozen=True)
class Feeds:
    """A set of tables: one catalog entry per table in ``tables``, and all their data in ``rows``."""

    tables: DataFrame
    rows: DataFrame


class FeedLayer:
    """A stored layer of feed tables, such as the raw or cleaned layer."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self._rows_name = f"{name}.rows"
        self._tables_name = f"{name}.tables"

    def exists(self) -> bool:
        return self.warehouse.find(self._tables_name) is not None

    def tables(self) -> DataFrame:
        """Return the catalog, with one row per current table."""
        return self.warehouse.read(self._tables_name)

    def read(self) -> Feeds:
        """Read the current tables and their rows."""
        catalog_df = self.tables()
        rows_table = self.warehouse.find(self._rows_name)
        rows_df = self.warehouse.read(rows_table, with_version=True).withColumnRenamed(
            VERSION_COLUMN, "stored_in"
        )
        if len(rows_table.versions) > 1:
            join_keys = [*TABLE_KEY, "stored_in"]
            rows_df = lookup_join(
                rows_df, catalog_df.select(join_keys), join_keys, "inner"
            )
        return Feeds(catalog_df.drop("stored_in"), rows_df.drop("stored_in"))

    def read_table(self, schema_name: str, table_name: str) -> DataFrame:
        """Read one table as a regular DataFrame, with its own column names and types plus the lineage column."""
        table_filter = (F.col("schema_name") == schema_name) & (
            F.col("table_name") == table_name
        )
        entry = self.tables().filter(table_filter).first()
        if entry is None:
            raise LookupError(f"there is no table {schema_name}.{table_name}")
        columns = {}
        for position, (name, kind) in enumerate(entry["columns"]):
            cell = F.col("cells")[position]
            columns[name] = cell[kind] if kind in (NUMBER, TIME) else cell_text(cell)
        if SOURCE_FILE not in map(str.lower, columns):
            columns[SOURCE_FILE] = F.col(SOURCE_FILE)
        rows_df = self.warehouse.read(
            replace(self.warehouse.find(self._rows_name), versions=[entry.stored_in])
        )
        return rows_df.filter(table_filter).select(
            *(column.alias(name) for name, column in columns.items())
        )

    def write_rows(self, rows_df: DataFrame) -> StoredTable:
        """Write table rows, which stay invisible to readers until ``publish`` adds their tables to the catalog."""
        return self.warehouse.write(
            self._rows_name, rows_df.sortWithinPartitions(*TABLE_KEY), ["schema_name"]
        )

    def publish(
        self,
        tables_df: DataFrame,
        rows_table: StoredTable,
        *extra_tables: StoredTable,
        drop: DataFrame | None = None,
        keep_others: bool = True,
    ) -> None:
        """Atomically upsert tables into the catalog by name and remove those listed in ``drop``."""
        catalog_df = tables_df.withColumn("stored_in", F.lit(rows_table.versions[0]))
        existing_table = self.warehouse.find(self._rows_name) if keep_others else None
        if existing_table:
            stale_keys_df = union_all(
                df.select(TABLE_KEY) for df in (tables_df, drop) if df is not None
            )
            catalog_df = union_all(
                [catalog_df, self.tables().join(stale_keys_df, TABLE_KEY, "left_anti")]
            )
        catalog_table = self.warehouse.write(self._tables_name, catalog_df)
        if existing_table:
            active_versions = {
                row.stored_in
                for row in self.warehouse.read(catalog_table)
                .select("stored_in")
                .distinct()
                .collect()
            }
            rows_table = rows_table.after(
                replace(
                    existing_table,
                    versions=[
                        v for v in existing_table.versions if v in active_versions
                    ],
                )
            )
        self.warehouse.publish(catalog_table, rows_table, *extra_tables)
