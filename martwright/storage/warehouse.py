"""Versioned Parquet tables that are staged first and then published atomically.

Overwriting a Parquet directory deletes the old data before the new data is committed, and a job
cannot overwrite its own input. Every write therefore goes to a new directory::

    <root>/<schema>/<table>/table_version=<id>/    data files
    <root>/<schema>/_releases/<n>.json               manifest of each table's versions

A schema's latest release defines its current tables. Publishing adds a single manifest, so any number
of tables in a schema change atomically and readers never see a partial write. Only one application
may publish to a schema at a time. This module never deletes data; see ``unused_folders``.
"""

import json
import threading
import uuid
from bisect import bisect
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.frames import create_literal_df
from martwright.functions.text import quoted
from martwright.storage.files import Location
from martwright.storage.scratch import COMPRESSION_OPTIONS, new_scratch_path

VERSION_COLUMN = "table_version"

_APPENDS_PER_REWRITE = 100
_REWRITTEN_VERSIONS = "rewritten_versions"

# The Parquet v2 writer delta-encodes ascending keys and sorted IDs.
_TABLE_WRITE_OPTIONS = {**COMPRESSION_OPTIONS, "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a fully written table snapshot, published or not. ``name`` is ``schema.table``."""

    name: str
    columns: str
    versions: Sequence[str] = ()
    notes: Mapping[str, object] = field(default_factory=dict)

    @property
    def schema_name(self) -> str:
        return _get_schema_name(self.name)

    @property
    def table_name(self) -> str:
        return self.name.partition(".")[2]

    def after(self, previous: "StoredTable | None") -> "StoredTable":
        """Return a snapshot with these versions appended to those of ``previous``, if any."""
        return (
            replace(self, versions=[*previous.versions, *self.versions])
            if previous
            else self
        )


class Warehouse:
    """Manages the tables under a root directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self._publishing = threading.Lock()

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        compact: bool = False,
        **notes,
    ) -> StoredTable:
        """Stage a new table version without publishing it. Use ``compact`` for large tables."""
        version = f"v{uuid.uuid4().hex}"
        writer = df.write.options(**_TABLE_WRITE_OPTIONS if compact else {})
        writer.parquet(
            self._version_folder(name, version), partitionBy=list(partition_by) or None
        )
        return StoredTable(name, df.schema.toNullable().json(), [version], notes)

    def publish(self, *tables: StoredTable, withdraw: Collection[str] = ()) -> None:
        """Make the given tables current, creating their schemas if needed, and unpublish those in ``withdraw``."""
        with self._publishing:
            for schema in dict.fromkeys(
                map(_get_schema_name, [*(table.name for table in tables), *withdraw])
            ):
                release_number, current_tables = self._latest_release(schema)
                current_tables |= {
                    table.name: table for table in tables if table.schema_name == schema
                }
                manifest = self._release(schema, release_number + 1)
                manifest.create_json(
                    [
                        asdict(table)
                        for name, table in current_tables.items()
                        if name not in withdraw
                    ]
                )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        compact: bool = False,
        **notes,
    ) -> DataFrame:
        """Write and publish a table, replacing any existing one, and return the stored data."""
        table = self.write(name, df, partition_by, compact=compact, **notes)
        self.publish(table)
        return self.read(table)

    def appended(
        self, staged: StoredTable, previous: StoredTable | None = None
    ) -> StoredTable:
        """Return an unpublished snapshot that appends ``staged`` to ``previous`` (by default, the current table).

        Each append adds a directory. Once enough have accumulated, they are compacted into one.
        """
        previous = previous or self.find(staged.name)
        table = staged.after(previous)
        num_compacted = previous.notes.get(_REWRITTEN_VERSIONS, 0) if previous else 0
        versions = table.versions
        uncompacted_versions = table.versions[num_compacted:]
        if len(uncompacted_versions) >= _APPENDS_PER_REWRITE:
            compacted_table = self.write(
                table.name, self.read(replace(table, versions=uncompacted_versions))
            )
            versions = [*versions[:num_compacted], *compacted_table.versions]
            num_compacted = num_compacted + 1
        return replace(
            table,
            versions=versions,
            notes={**table.notes, _REWRITTEN_VERSIONS: num_compacted},
        )

    def create_if_absent(
        self, name: str, df: DataFrame, *, compact: bool = False
    ) -> DataFrame:
        """Create the table if it does not exist, and return the stored data."""
        existing = self.find(name)
        return (
            self.read(existing) if existing else self.replace(name, df, compact=compact)
        )

    def declare(self, name: str, columns: StructType | str) -> None:
        """Create an empty table with the given columns if the table does not exist."""
        if self.find(name) is None:
            columns = (
                StructType.fromDDL(columns) if isinstance(columns, str) else columns
            )
            self.publish(StoredTable(name, columns.toNullable().json()))

    def read(
        self, table: StoredTable | str, *, with_version: bool = False
    ) -> DataFrame:
        """Read a table snapshot, or the current table if given a name."""
        if isinstance(table, str):
            name, table = table, self.find(table)
            if table is None:
                raise LookupError(f"there is no table {name} in {self.root}")
        read_schema = StructType.fromJson(json.loads(table.columns)).add(
            VERSION_COLUMN, "string"
        )
        if table.versions:
            reader = self.spark.read.schema(read_schema).option(
                "basePath", self._folder(table.name)
            )
            df = reader.parquet(*self._folders_of(table))
        else:
            df = create_literal_df(self.spark, [], read_schema)
        if df.columns != read_schema.names:
            df = df.select(*map(quoted, read_schema.names))
        return df if with_version else df.drop(VERSION_COLUMN)

    def find(self, name: str) -> StoredTable | None:
        """Return the current snapshot of a table, or None if the table does not exist."""
        return self._latest_release(_get_schema_name(name))[1].get(name)

    def schemas(self) -> list[str]:
        return Location(self.spark, self.root).names()

    def tables(self, schema: str) -> list[StoredTable]:
        """Return the current tables in a schema."""
        return list(self._latest_release(schema)[1].values())

    def register_views(self, schema: str) -> None:
        """Make a schema's current tables known to Spark SQL under their own names, such as ``dw.fact_order``.

        The views show the present release; call this again after the next one.
        """
        self.spark.sql(f"create schema if not exists {quoted(schema)}")
        for table in self.tables(schema):
            columns = ", ".join(map(quoted, self.read(table).columns))
            paths = (
                quoted(Location(self.spark, path).qualified())
                for path in self._folders_of(table)
            )
            if query := " union all ".join(
                f"select {columns} from parquet.{path}" for path in paths
            ):
                self.spark.sql(
                    f"create or replace view {quoted(schema)}.{quoted(table.table_name)} as {query}"
                )

    def unused_folders(self) -> list[str]:
        """Return the directories that no current table references: superseded and unpublished versions.

        A retention job may delete them once no reader or incomplete run needs them.
        """
        unused_paths = []
        for schema in self.schemas():
            used_paths = {
                path
                for table in self.tables(schema)
                for path in self._folders_of(table)
            }
            for table in Location(self.spark, f"{self.root}/{schema}").names():
                table_dir = self._folder(f"{schema}.{table}")
                entries = Location(self.spark, table_dir).names()
                unused_paths += sorted(
                    {f"{table_dir}/{entry}" for entry in entries} - used_paths
                )
        return unused_paths

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/', 1)}"

    def _version_folder(self, name: str, version: str) -> str:
        return f"{self._folder(name)}/{VERSION_COLUMN}={version}"

    def _folders_of(self, table: StoredTable) -> list[str]:
        return [self._version_folder(table.name, version) for version in table.versions]

    def _release(self, schema: str, release_number: int) -> Location:
        return Location(
            self.spark, f"{self.root}/{schema}/_releases/{release_number:09}.json"
        )

    def _latest_release(self, schema: str) -> tuple[int, dict[str, StoredTable]]:
        """Return the latest release number and its tables.

        Releases are numbered consecutively from 1, so a binary search avoids listing them all.
        """
        upper_bound = 1
        while self._release(schema, upper_bound).exists():
            upper_bound *= 2
        latest = (
            bisect(
                range(upper_bound),
                False,
                upper_bound // 2 + 1,
                key=lambda n: not self._release(schema, n).exists(),
            )
            - 1
        )
        entries = self._release(schema, latest).read_json() if latest else []
        return latest, {entry["name"]: StoredTable(**entry) for entry in entries}


def _get_schema_name(name: str) -> str:
    return name.partition(".")[0]
