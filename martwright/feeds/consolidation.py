"""Merge cleaned tables that are fragments of one logical table, matched by their column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.feeds.layer import CELL_ROW_WEIGHT, TABLE_KEY, FeedLayer
from martwright.functions.cells import (
    EMPTY,
    MIXED,
    TEXT,
    cell_text,
    make_cell,
    make_column,
)
from martwright.functions.naming import SOURCE_TABLE_COLUMN, merged_name_of
from martwright.operators.joins import repartition_by_keys, lookup_join
from martwright.storage.scratch import spilled

_GROUP_KEY = ["schema_name", "column_names"]
_IS_MERGED = "status = 'merged'"


def consolidate(layer: FeedLayer) -> DataFrame:
    """Merge a layer's matching tables, drop the originals, and return the status of every input table.

    Tables are grouped by schema name and set of column names. A single-table group gets status
    ``alone``. A larger group is named after its first table in name order. If several groups resolve
    to the same name, the one whose first table sorts lowest is ``merged`` and the others are left
    unchanged with status ``name_clash``.
    """
    feeds = layer.read()
    tables = feeds.tables.withColumn("column_names", F.array_sort("columns.name"))
    groups = _plan_groups(tables)
    merge_plans = groups.select(
        *_GROUP_KEY, "status", "merged_name", F.col("columns").alias("merged_columns")
    )
    planned_tables = spilled(lookup_join(tables, merge_plans, _GROUP_KEY, "inner"))

    tables_to_merge = planned_tables.filter(_IS_MERGED)
    written_rows = layer.write_rows(
        _align_to_merged_schema(feeds.rows, tables_to_merge)
    )
    merged_tables = groups.filter(_IS_MERGED).select(
        "schema_name",
        F.col("merged_name").alias("table_name"),
        F.array_append(
            "columns", make_column(F.lit(SOURCE_TABLE_COLUMN), F.lit(TEXT))
        ).alias("columns"),
        "row_count",
    )
    layer.publish(merged_tables, written_rows, drop=tables_to_merge)
    return planned_tables.selectExpr(
        "schema_name",
        "table_name as piece_name",
        "status",
        f"if({_IS_MERGED}, merged_name, table_name) as final_name",
        "row_count",
    )


def _plan_groups(tables: DataFrame) -> DataFrame:
    """Return each group's status, merged name and columns, using the column order of its first table by name."""
    columns = (
        tables.selectExpr(
            *_GROUP_KEY,
            "table_name",
            "row_count",
            "posexplode(columns) as (place, entry)",
        )
        .groupBy(*_GROUP_KEY, "entry.name")
        .agg(
            F.expr("min(table_name) as least_piece"),
            F.expr("count(*) as pieces"),
            F.expr("sum(row_count) as row_count"),
            F.expr("min_by(place, table_name) as place"),
            F.expr(
                f"""if(bool_or(entry.kind in ('{TEXT}', '{MIXED}')), '{TEXT}',
                       coalesce(min(nullif(entry.kind, '{EMPTY}')), '{EMPTY}')) as kind"""
            ),
        )
    )
    groups = spilled(
        columns.groupBy(*_GROUP_KEY, "least_piece", "pieces", "row_count")
        .agg(
            F.expr(
                "array_sort(collect_list(struct(place, struct(name, kind) as entry))).entry as columns"
            )
        )
        .withColumn("merged_name", merged_name_of("least_piece"))
    )
    target_key = ["schema_name", "merged_name"]
    name_owners = (
        groups.filter("pieces > 1")
        .groupBy(target_key)
        .agg(F.min("least_piece").alias("owner"))
    )
    status_expr = "case when pieces = 1 then 'alone' when least_piece = owner then 'merged' else 'name_clash' end"
    return lookup_join(groups, name_owners, target_key).withColumn(
        "status", F.expr(status_expr)
    )


def _align_to_merged_schema(rows: DataFrame, tables_to_merge: DataFrame) -> DataFrame:
    """Align rows to the merged table's name and column order, widening numbers to text in text columns."""

    def align_cell(column: Column, position: Column) -> Column:
        cell = F.element_at("cells", position)
        needs_widening = (column["kind"] == TEXT) & cell["number"].isNotNull()
        return F.when(
            needs_widening, make_cell(column["name"], text=cell_text(cell))
        ).otherwise(cell)

    plans = tables_to_merge.selectExpr(
        *TABLE_KEY,
        "merged_name",
        "merged_columns",
        "transform(merged_columns.name, name -> int(array_position(columns.name, name))) as places",
    )
    lineage_cell = make_cell(F.lit(SOURCE_TABLE_COLUMN), text=F.col("table_name"))
    cells = F.array_append(
        F.zip_with("merged_columns", "places", align_cell), lineage_cell
    )
    planned_rows = lookup_join(
        repartition_by_keys(rows, TABLE_KEY, CELL_ROW_WEIGHT),
        plans,
        TABLE_KEY,
        "inner",
        keys_like=rows,
    )
    return planned_rows.withColumns(
        {"cells": cells, "table_name": F.col("merged_name")}
    ).select(rows.columns)
