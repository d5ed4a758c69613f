"""Incremental loads into a stored star schema, without rebuilding it or changing dimension surrogate keys."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.cleaning.tables import CLEANED_TABLES, CleanedTable
from martwright.concurrency import map_concurrently
from martwright.frames import is_small, union_all
from martwright.operators.joins import repartition_by_keys, bloom_prefilter, lookup_join
from martwright.star import fact
from martwright.star.builder import FactRows, StarBuilder
from martwright.star.constraints import enforce_key_constraints
from martwright.star.dimensions import DIMENSIONS, Dimension
from martwright.star.fact import FACT_INPUTS, FACT_KEY, Grain, build_fact
from martwright.storage.files import Location
from martwright.storage.scratch import spilled
from martwright.storage.warehouse import VERSION_COLUMN, StoredTable, Warehouse

_FACT_TABLE = Grain.ORDER.value

# Table properties: the fact table records each load's first key; cleaned tables record pending loads' versions.
_LOADS_PROPERTY = "loads"
_PENDING_LOADS_PROPERTY = "pending_loads"

DeliveredTables = Mapping[CleanedTable, DataFrame]


def incremental_fact_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    load_name: str | None = None,
) -> DataFrame:
    """Load one delivery's staged tables into the output star schema and return the fact table with ``load_no``.

    The first delivery must contain all tables; later ones may contain any subset. Loads are idempotent:
    each is identified by its name, which defaults to the source path, and is never applied twice.
    """
    return apply_delivery(
        Warehouse(spark, output), *_read_delivery(spark, source, load_name)
    )


def late_line_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    load_name: str | None = None,
) -> DataFrame:
    """Load a delivery into the star schema and restate existing orders that have late-arriving rows.

    This extends ``incremental_fact_load`` to prices, products, delays, offers and sellers that arrive
    after their order. An affected order's fact rows are rebuilt as if the order were new, so they get
    new surrogate keys and this load's ``load_no``. All other rows are unchanged.
    """
    return apply_delivery(
        Warehouse(spark, output),
        *_read_delivery(spark, source, load_name),
        restate=True,
    )


def apply_delivery(
    warehouse: Warehouse,
    name: str,
    delivered: DeliveredTables,
    *,
    restate: bool = False,
) -> DataFrame:
    """Load raw rows into the cleaned layers, then the dimensions and fact table, creating them on the first load.

    New records get their dimension's next surrogate keys, even if the natural key already exists. New
    orders are joined to all stored lines, delays, offers and links. Without ``restate``, the fact table is
    append-only, so late-arriving lines are not included until the next full refresh. The star schema and
    the load metadata are published atomically, so an interrupted load can safely be rerun.
    """
    fact_table = warehouse.find(_FACT_TABLE)
    if fact_table is None:
        _run_initial_load(warehouse, name, delivered)
    elif name not in _get_applied_loads(fact_table):
        _run_incremental_load(warehouse, name, delivered, fact_table, restate)
    first_keys = sorted(_get_applied_loads(warehouse.find(_FACT_TABLE)).values())
    return warehouse.read(_FACT_TABLE).withColumn(
        "load_no", _find_load_number(first_keys)
    )


def _find_load_number(first_keys: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted ``first_keys`` at or below a fact row's key."""
    if not first_keys:
        return F.lit(offset)
    mid = len(first_keys) // 2
    left_branch = F.when(
        F.col(FACT_KEY) < first_keys[mid], _find_load_number(first_keys[:mid], offset)
    )
    return left_branch.otherwise(
        _find_load_number(first_keys[mid + 1 :], offset + mid + 1)
    )


def _read_delivery(
    spark: SparkSession, source: str, name: str | None
) -> tuple[str, DeliveredTables]:
    delivered = {
        table: table.read_raw(spark, source)
        for table in CLEANED_TABLES
        if table.is_in(spark, source)
    }
    return name or Location(spark, source).qualified(), delivered


def _get_applied_loads(fact_table: StoredTable) -> dict[str, int]:
    """Map each applied load to its first key. A fact table built by another job counts as one unnamed load."""
    return fact_table.notes.get(_LOADS_PROPERTY, {"": 1})


def _get_pending_loads(
    cleaned_table: StoredTable, fact_table: StoredTable
) -> dict[str, list[str]]:
    """Map each load not yet applied to the fact table to the cleaned table versions it wrote."""
    return {
        load: versions
        for load, versions in cleaned_table.notes.get(
            _PENDING_LOADS_PROPERTY, {}
        ).items()
        if load not in _get_applied_loads(fact_table)
    }


def _run_initial_load(
    warehouse: Warehouse, name: str, delivered: DeliveredTables
) -> None:
    if missing := [
        table.raw_name for table in CLEANED_TABLES if table not in delivered
    ]:
        raise ValueError(f"the first delivery lacks {', '.join(missing)}")

    warehouse.publish(
        *map_concurrently(
            warehouse.spark,
            partial(_write_cleaned, warehouse, delivered),
            CLEANED_TABLES,
        )
    )
    builder = StarBuilder.from_layers(warehouse, warehouse)
    dim_tables, fact_inputs = builder.prepare_fact()
    fact_table = warehouse.write(
        _FACT_TABLE,
        builder.fact(dim_tables, fact_inputs),
        compact=True,
        **{_LOADS_PROPERTY: {name: 1}},
    )
    builder.publish(dim_tables.values(), fact_table)


def _write_cleaned(
    warehouse: Warehouse, delivered: DeliveredTables, table: CleanedTable
) -> StoredTable:
    raw_df = delivered[table]
    return warehouse.write(
        table.name, table.clean_by_order(raw_df), compact="order_id" in raw_df.columns
    )


def _run_incremental_load(
    warehouse: Warehouse,
    name: str,
    delivered: DeliveredTables,
    fact_table: StoredTable,
    restate: bool,
) -> None:
    def load_new_rows(table: CleanedTable) -> DataFrame:
        stored_table = warehouse.find(table.name)
        if table not in delivered or stored_table is None:
            return warehouse.read(table.name).limit(0)
        pending_loads = _get_pending_loads(stored_table, fact_table)
        if name not in pending_loads:
            written_table = _write_cleaned(warehouse, delivered, table)
            pending_loads[name] = written_table.versions
            warehouse.publish(
                warehouse.appended(
                    replace(
                        written_table, notes={_PENDING_LOADS_PROPERTY: pending_loads}
                    )
                )
            )
        return warehouse.read(replace(stored_table, versions=pending_loads[name]))

    def append_to_dimension(dimension: Dimension) -> StoredTable:
        primary_table, *detail_tables = dimension.inputs
        if primary_table not in delivered:
            return warehouse.find(dimension.name)
        next_key = _get_next_surrogate_key(
            warehouse.read(dimension.name), dimension.key
        )
        new_members_df = dimension.numbered(
            [
                new_dfs[primary_table],
                *(warehouse.read(table.name) for table in detail_tables),
            ],
            next_key,
        )
        dim_table = warehouse.appended(warehouse.write(dimension.name, new_members_df))
        enforce_key_constraints(dimension, warehouse.read(dim_table))
        return dim_table

    new_dfs = dict(
        zip(
            CLEANED_TABLES,
            map_concurrently(warehouse.spark, load_new_rows, CLEANED_TABLES),
        )
    )
    dim_tables = map_concurrently(warehouse.spark, append_to_dimension, DIMENSIONS)
    orders_df = new_dfs[fact.ORDERS.table]
    first_key = _get_next_surrogate_key(warehouse.read(fact_table), FACT_KEY)
    if restate:
        referenced_ids_df = union_all(
            new_dfs[fact_input.table].select("ORDER_ID")
            for fact_input in FACT_INPUTS
            if fact_input is not fact.ORDERS
        )
        order_ids_df = spilled(referenced_ids_df.dropna().distinct())
        orders_df = orders_df.unionByName(
            _read_loaded_orders(warehouse, fact_table, order_ids_df)
        )
        fact_table = _delete_orders_from_fact(warehouse, fact_table, order_ids_df)
    fact_df = build_fact(
        _get_fact_inputs(warehouse, orders_df),
        dict(zip(DIMENSIONS, map(warehouse.read, dim_tables))),
    )
    fact_df = fact_df.withColumn(FACT_KEY, F.col(FACT_KEY) + (first_key - 1))
    new_fact_table = warehouse.write(
        _FACT_TABLE,
        fact_df,
        compact=True,
        **{_LOADS_PROPERTY: _get_applied_loads(fact_table) | {name: first_key}},
    )
    warehouse.publish(*dim_tables, warehouse.appended(new_fact_table, fact_table))


def _get_fact_inputs(warehouse: Warehouse, orders_df: DataFrame) -> FactRows:
    """Return the fact inputs for the given orders, pruning large tables with a Bloom filter before any shuffle."""
    input_dfs = {
        fact_input: warehouse.read(fact_input.table.name)
        for fact_input in FACT_INPUTS
        if fact_input is not fact.ORDERS
    }
    if large_dfs := {
        fact_input: df.select(fact_input.columns)
        for fact_input, df in input_dfs.items()
        if not is_small(df)
    }:
        filtered_dfs = bloom_prefilter(list(large_dfs.values()), orders_df, "order_id")
        input_dfs |= zip(
            large_dfs, map_concurrently(warehouse.spark, spilled, filtered_dfs)
        )
    return {fact.ORDERS: orders_df, **input_dfs}


def _read_loaded_orders(
    warehouse: Warehouse, fact_table: StoredTable, ids: DataFrame
) -> DataFrame:
    """Read the cleaned rows for the given order IDs, excluding rows from pending loads."""
    orders_table = warehouse.find(fact.ORDERS.table.name)
    pending_table = replace(
        orders_table,
        versions=[
            version
            for versions in _get_pending_loads(orders_table, fact_table).values()
            for version in versions
        ],
    )
    orders_df, pending_df = (
        lookup_join(warehouse.read(table), ids, ["ORDER_ID"], "inner")
        for table in (orders_table, pending_table)
    )
    return spilled(
        orders_df.exceptAll(pending_df) if pending_table.versions else orders_df
    )


def _delete_orders_from_fact(
    warehouse: Warehouse, fact_table: StoredTable, ids: DataFrame
) -> StoredTable:
    """Return an unpublished fact table without the given orders, rewriting only the versions that contain them."""
    order_versions_df = warehouse.read(fact_table, with_version=True).select(
        "ORDER_ID", VERSION_COLUMN
    )
    matched_df = spilled(
        order_versions_df.distinct().join(ids, "ORDER_ID", "left_semi")
    )
    stale_versions = [
        row[VERSION_COLUMN]
        for row in matched_df.select(VERSION_COLUMN).distinct().collect()
    ]
    if not stale_versions:
        return fact_table
    stale_df = warehouse.read(replace(fact_table, versions=stale_versions))
    rewritten_table = warehouse.write(
        _FACT_TABLE,
        _exclude_orders(stale_df, matched_df.select("ORDER_ID")).select(
            stale_df.columns
        ),
    )
    return replace(
        fact_table,
        versions=[
            *(
                version
                for version in fact_table.versions
                if version not in stale_versions
            ),
            *rewritten_table.versions,
        ],
    )


def _exclude_orders(fact_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join fact rows against a subset of their order IDs. A hash join avoids sorting the much larger fact side."""
    if is_small(ids):
        return fact_df.join(ids, "ORDER_ID", "left_anti")
    partitioned_df = repartition_by_keys(fact_df, ["ORDER_ID"])
    if partitioned_df is fact_df:
        return lookup_join(
            fact_df, ids.distinct().withColumn("restated", F.lit(True)), ["ORDER_ID"]
        ).filter("restated is null")
    return partitioned_df.join(ids.hint("shuffle_hash"), "ORDER_ID", "left_anti")


def _get_next_surrogate_key(df: DataFrame, key: str) -> int:
    return df.selectExpr(f"greatest(max({key}), 0) + 1").first()[0]
