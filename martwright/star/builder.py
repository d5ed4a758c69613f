"""Write the star schema tables in dependency order and publish only mutually consistent versions."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from martwright.cleaning.tables import CLEANED_TABLES, CleanedTable
from martwright.concurrency import run_concurrently, map_concurrently
from martwright.functions.naming import SOURCE_FILE
from martwright.star.constraints import enforce_key_constraints
from martwright.star.dimensions import DIMENSIONS, Dimension
from martwright.star.fact import FACT_INPUTS, ORDERS, FactInput, Grain, build_facts
from martwright.storage.run_record import StepRunner, always_run
from martwright.storage.scratch import spilled
from martwright.storage.warehouse import StoredTable, Warehouse

StoredDimensions = Mapping[Dimension, StoredTable]
FactRows = Mapping[FactInput, DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StarBuilder:
    """Builds the star schema from the cleaned tables supplied by the ``cleaned`` callable."""

    warehouse: Warehouse
    cleaned: Callable[[CleanedTable], DataFrame]
    step: StepRunner = always_run

    @classmethod
    def from_layers(
        cls, layers: Warehouse, warehouse: Warehouse, step: StepRunner = always_run
    ) -> "StarBuilder":
        """Create a builder that reads the cleaned tables published in ``layers``."""
        return cls(warehouse, lambda table: layers.read(table.name), step)

    @classmethod
    def for_source(
        cls, spark: SparkSession, source: str, output: str | None
    ) -> "StarBuilder":
        """Create a builder that reads the source's cleaned layers if present, or else cleans its staged tables."""
        layers = Warehouse(spark, source)
        warehouse = Warehouse(spark, output)
        if has_cleaned_layers(layers):
            return cls.from_layers(layers, warehouse)

        fact_columns = {
            fact_input.table: fact_input.columns for fact_input in FACT_INPUTS
        } | {ORDERS.table: [*ORDERS.columns, SOURCE_FILE]}
        # Joins count their keys first, so materialize their inputs to avoid reading and cleaning them twice.
        joined_tables = {
            table
            for dimension in DIMENSIONS
            if len(dimension.inputs) > 1
            for table in dimension.inputs
        }

        def clean_table(table: CleanedTable) -> DataFrame:
            cleaned_df = table.clean_by_order(table.read_raw(spark, source))
            if table in fact_columns:
                return spilled(cleaned_df.select(fact_columns[table]), compact=True)
            return spilled(cleaned_df) if table in joined_tables else cleaned_df

        return cls(warehouse, clean_table)

    def members(self, dimension: Dimension) -> DataFrame:
        """Build a dimension's rows without validating or writing them."""
        return dimension.build(
            *map_concurrently(self.warehouse.spark, self.cleaned, dimension.inputs)
        )

    def write_dimension(self, dimension: Dimension) -> StoredTable:
        """Write a dimension and validate the written rows, raising on a key constraint violation."""

        def write() -> StoredTable:
            stored_table = self.warehouse.write(dimension.name, self.members(dimension))
            enforce_key_constraints(dimension, self.warehouse.read(stored_table))
            return stored_table

        return self.step(dimension.name, write)

    def write_dimensions(self) -> StoredDimensions:
        return dict(
            zip(
                DIMENSIONS,
                map_concurrently(
                    self.warehouse.spark, self.write_dimension, DIMENSIONS
                ),
            )
        )

    def prepare_fact(self) -> tuple[StoredDimensions, FactRows]:
        """Write the dimensions and load the fact table's cleaned inputs concurrently."""
        loaders = (
            partial(self.cleaned, fact_input.table) for fact_input in FACT_INPUTS
        )
        stored_dims, *input_dfs = run_concurrently(
            self.warehouse.spark, self.write_dimensions, *loaders
        )
        return stored_dims, dict(zip(FACT_INPUTS, input_dfs))

    def fact(
        self,
        stored_dims: StoredDimensions,
        input_dfs: FactRows,
        grain: Grain = Grain.ORDER,
    ) -> DataFrame:
        """Build the fact table with surrogate keys from the stored dimensions."""
        return self.facts(stored_dims, input_dfs, grain)[0]

    def facts(
        self,
        stored_dims: StoredDimensions,
        input_dfs: FactRows,
        grain: Grain = Grain.ORDER,
        conditions: Sequence[Column] = (),
    ) -> list[DataFrame]:
        """Return the full fact table, followed by one fact table per condition for the matching order rows."""
        dimension_dfs = {
            dimension: self.warehouse.read(table)
            for dimension, table in stored_dims.items()
        }
        return build_facts(input_dfs, dimension_dfs, grain, conditions)

    def publish_star(self, grain: Grain = Grain.ORDER) -> DataFrame:
        """Write the dimensions and then the fact table, publish all six atomically, and return the fact table."""
        stored_dims, input_dfs = self.prepare_fact()

        def write() -> StoredTable:
            return self.warehouse.write(
                grain.value, self.fact(stored_dims, input_dfs, grain), compact=True
            )

        fact_table = self.step(grain.value, write)
        self.publish(stored_dims.values(), fact_table)
        return self.warehouse.read(fact_table)

    def publish_dimension(self, dimension: Dimension) -> DataFrame:
        """Rebuild and publish a single dimension, and return it."""
        stored_table = self.write_dimension(dimension)
        self.publish([stored_table])
        return self.warehouse.read(stored_table)

    def publish(
        self, dimension_tables: Collection[StoredTable], *fact_tables: StoredTable
    ) -> None:
        """Publish dimensions together with the fact tables that were built from them.

        Surrogate keys are reassigned on every build. If an existing key now maps to a different row, any fact
        table that was not rebuilt would join to the wrong dimension rows, so it is unpublished in the same step.
        """
        other_facts = {
            grain.value for grain in Grain if self.warehouse.find(grain.value)
        } - {table.name for table in fact_tables}
        stale_facts = (
            other_facts
            if other_facts and any(map(self._moves_keys, dimension_tables))
            else set()
        )
        for name in stale_facts:
            _log.warning(
                "withdrawing %s, because its dimensions have changed; build it again",
                name,
            )
        self.warehouse.publish(*dimension_tables, *fact_tables, withdraw=stale_facts)

    def _moves_keys(self, dimension: StoredTable) -> bool:
        return (
            not self.warehouse.read(dimension.name)
            .exceptAll(self.warehouse.read(dimension))
            .isEmpty()
        )


def has_cleaned_layers(warehouse: Warehouse) -> bool:
    """Return whether the location is a warehouse with cleaned tables rather than a folder of staged tables."""
    return any(
        warehouse.tables(schema)
        for schema in {table.schema for table in CLEANED_TABLES}
    )
