"""Apply the operations and default cleaning recipes to any number of tables in one job.

These are the recipes from ``martwright.cleaning.recipes``, adapted to rows stored as arrays of cells.
A cleaning plan with one entry per column is computed once per table and joined to the table's rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import run_concurrently
from martwright.feeds.extraction import USER_CARDS, USER_JOBS
from martwright.feeds.ingest import Delivery, derive_name_columns
from martwright.feeds.layer import CELL_ROW_WEIGHT, TABLE_KEY, Feeds
from martwright.frames import union_all
from martwright.functions.cells import EMPTY, NUMBER, TEXT, TIME, make_cell, make_column
from martwright.functions.dates import parse_time
from martwright.functions.naming import (
    CLEANED_SUFFIX,
    INDEX_HEADER,
    SOURCE_TABLE_COLUMN,
    SOURCE_FILE,
    to_cleaned_name,
)
from martwright.functions.numbers import has_currency, parse_price, parse_quantity
from martwright.functions.text import coalesce_unknown, strip
from martwright.operators.joins import repartition_by_keys, lookup_join
from martwright.sources.landing import landing_files
from martwright.sources.readers import cell_rows

_IS_OPERATIONS_FILE = "startswith(file_path, 'operation/')"

# Matches Postgres and Airflow system tables, and tables that are already cleaned.
_EXCLUDED_TABLE_PATTERN = rf"\A(pg_|airflow)|{CLEANED_SUFFIX}\z"


def is_side_feed() -> Column:
    """Return whether ``file_path`` is a side feed: a table that needs cleaning but has no dedicated recipe."""
    return ~(
        USER_JOBS.claims()
        | USER_CARDS.claims()
        | derive_name_columns()["table_name"].rlike(_EXCLUDED_TABLE_PATTERN)
    )


def filter_side_feed_tables(tables: DataFrame) -> DataFrame:
    """Filter the raw tables to side feeds."""
    return tables.filter(is_side_feed())


def apply_operations_recipe(raw: Feeds) -> Feeds:
    """Trim headers, parse money columns, deduplicate rows, parse quantities and drop the index.

    A column is treated as money if any of its cells in that file contains a currency symbol.
    """
    money_positions = (
        raw.rows.selectExpr("file_path", "posexplode(cells.text) as (place, text)")
        .filter(has_currency("text"))
        .groupBy("file_path")
        .agg(F.collect_set("place").alias("money_places"))
    )

    def plan_column(column: Column, position: Column) -> Column:
        name = strip(column["name"])
        is_money = F.coalesce(F.array_contains("money_places", position), F.lit(False))
        kind = F.when(is_money | (name == "quantity"), NUMBER).otherwise(column["kind"])
        return make_column(name, kind).withField("is_money", is_money)

    def to_numeric_cell(
        cell: Column, column_plan: Column, parse: Callable[[Column], Column]
    ) -> Column:
        return make_cell(
            column_plan["name"],
            number=F.coalesce(F.abs(cell["number"]), parse(cell["text"])),
        )

    def parse_money_cell(cell: Column, column_plan: Column) -> Column:
        unparsed = make_cell(
            column_plan["name"], text=cell["text"], number=cell["number"]
        )
        return F.when(
            column_plan["is_money"], to_numeric_cell(cell, column_plan, parse_price)
        ).otherwise(unparsed)

    def parse_quantity_cell(cell: Column) -> Column:
        return F.when(
            cell["name"] == "quantity", to_numeric_cell(cell, cell, parse_quantity)
        ).otherwise(cell)

    tables = raw.tables.join(money_positions, "file_path", "left").withColumn(
        "plan", F.transform("columns", plan_column)
    )
    tables = tables.withColumn("plan", _suffix_duplicate_headers("plan"))
    rows = _join_cleaning_plans(_repartition_by_file(raw.rows), tables, raw.rows)
    rows = rows.withColumn("cells", F.zip_with("cells", "plan", parse_money_cell))
    rows = _deduplicate_within_file(rows).withColumn(
        "cells", F.transform(_drop_index_column("cells"), parse_quantity_cell)
    )
    return Feeds(_apply_planned_header(tables, _drop_index_column("plan")), rows)


def apply_default_recipe(raw: Feeds) -> Feeds:
    """Drop the index, deduplicate rows, parse date columns (matched by name), fill null text and uppercase headers."""

    def plan_column(column: Column) -> Column:
        kind = (
            F.when(column["name"].rlike("(?i)date"), TIME)
            .when((column["kind"] == EMPTY) & (F.col("row_count") > 0), TEXT)
            .otherwise(column["kind"])
        )
        return make_column(F.upper(column["name"]), kind)

    def clean_cell(cell: Column, column_plan: Column) -> Column:
        name = column_plan["name"]
        kind = column_plan["kind"]
        text = cell["text"]
        return (
            F.when(kind == TIME, make_cell(name, time=parse_time(text)))
            .when(kind == TEXT, make_cell(name, text=coalesce_unknown(text)))
            .otherwise(make_cell(name, text=text, number=cell["number"]))
        )

    tables = raw.tables.withColumn(
        "plan", F.transform(_drop_index_column("columns"), plan_column)
    )
    tables = tables.withColumn("plan", _suffix_duplicate_headers("plan"))
    unindexed = _repartition_by_file(raw.rows).select(
        "file_path", "row_no", _drop_index_column("cells").alias("cells")
    )
    deduplicated = _deduplicate_within_file(unindexed)
    rows = _join_cleaning_plans(deduplicated, tables, raw.rows).withColumn(
        "cells", F.zip_with("cells", "plan", clean_cell)
    )
    return Feeds(_apply_planned_header(tables, "plan"), rows.drop("plan"))


def clean_side_feeds(raw: Feeds) -> Feeds:
    """Clean each side feed into ``<table>_cleaned`` using its folder's recipe, and add a lineage column."""
    tables = filter_side_feed_tables(raw.tables)

    def clean_subset(
        recipe: Callable[[Feeds], Feeds], condition: str, lineage_column: str
    ) -> Feeds:
        cleaned = recipe(Feeds(tables.filter(condition), raw.rows.filter(condition)))
        cleaned_names = {key: to_cleaned_name(key) for key in TABLE_KEY}
        reserved = (lineage_column, SOURCE_TABLE_COLUMN)
        columns = F.array_append(
            _rename_reserved_columns("columns", reserved),
            make_column(F.lit(lineage_column), F.lit(TEXT)),
        )
        cells = F.array_append(
            _rename_reserved_columns("cells", reserved),
            make_cell(F.lit(lineage_column), text=F.col(SOURCE_FILE)),
        )
        return Feeds(
            cleaned.tables.withColumns({**cleaned_names, "columns": columns}),
            cleaned.rows.withColumns({**cleaned_names, "cells": cells}),
        )

    subsets = run_concurrently(
        tables.sparkSession,
        lambda: clean_subset(apply_operations_recipe, _IS_OPERATIONS_FILE, SOURCE_FILE),
        lambda: clean_subset(
            apply_default_recipe, f"not {_IS_OPERATIONS_FILE}", SOURCE_FILE.upper()
        ),
    )
    return Feeds(
        union_all(subset.tables for subset in subsets),
        union_all(subset.rows for subset in subsets),
    )


def clean_operations_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Clean the files in the operations folder, regardless of schema, and return one row per cell.

    Money columns are detected per file from their values. Pickles are loaded, so the source must be trusted.
    """
    return cell_rows(
        apply_operations_recipe(
            _read_side_feeds(spark, source, _IS_OPERATIONS_FILE)
        ).rows
    )


def clean_default_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Clean the files outside the operations folder that have no dedicated recipe, and return one row per cell.

    Date columns are detected by name, which also matches ``updated_by``. Pickles are loaded, so the
    source must be trusted.
    """
    cleaned = apply_default_recipe(
        _read_side_feeds(spark, source, f"not {_IS_OPERATIONS_FILE}")
    )
    return cell_rows(cleaned.rows, with_time=True)


def _read_side_feeds(spark: SparkSession, source: str, condition: str) -> Feeds:
    files = landing_files(spark, source).filter(condition)
    delivery = Delivery.decode(files, allow_pickle=True, with_rows=is_side_feed())
    return Feeds(filter_side_feed_tables(delivery.latest_tables()), delivery.rows)


def _repartition_by_file(rows: DataFrame) -> DataFrame:
    """Repartition by file into bounded-size partitions, reused by the plan join, deduplication and write."""
    return repartition_by_keys(rows, ["file_path"], CELL_ROW_WEIGHT)


def _join_cleaning_plans(
    rows: DataFrame, tables: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Inner-join each row to its table's name columns and cleaning plan."""
    plans = tables.select("file_path", *TABLE_KEY, SOURCE_FILE, "plan")
    return lookup_join(
        rows.select("file_path", "row_no", "cells"),
        plans,
        ["file_path"],
        "inner",
        keys_like=keys_like,
    )


def _deduplicate_within_file(rows: DataFrame) -> DataFrame:
    """Deduplicate rows with identical cells within each file, keeping the lowest row number."""
    dedup_keys = [name for name in rows.columns if name not in ("row_no", "plan")]
    return rows.groupBy(dedup_keys).agg(F.min("row_no").alias("row_no"))


def _apply_planned_header(tables: DataFrame, plan: Column | str) -> DataFrame:
    """Return the table metadata with column names and kinds taken from the cleaning plan."""
    columns = F.transform(
        plan, lambda column_plan: make_column(column_plan["name"], column_plan["kind"])
    )
    return tables.select(*TABLE_KEY, columns.alias("columns"))


def _drop_index_column(array_column: str) -> Column:
    """Remove the exporter's row index from an array of cells, columns or plan entries."""
    return F.expr(f"filter({array_column}, entry -> entry.name != '{INDEX_HEADER}')")


def _suffix_duplicate_headers(array_column: str) -> Column:
    """Append ``.1``, ``.2`` and so on to headers that became duplicates during cleaning."""

    def add_suffix(entry: Column, position: Column) -> Column:
        name = entry["name"]
        prior_count = position - F.size(
            F.array_remove(F.slice(f"{array_column}.name", 1, position), name)
        )
        return F.when(
            prior_count > 0,
            entry.withField("name", F.concat_ws(".", name, prior_count)),
        ).otherwise(entry)

    return F.transform(array_column, add_suffix)


def _rename_reserved_columns(array_column: str, reserved: tuple[str, ...]) -> Column:
    """Append ``.own`` to source column names that collide with lineage columns, so both are preserved."""

    def rename(entry: Column) -> Column:
        name = entry["name"]
        return F.when(
            name.isin(*reserved), entry.withField("name", F.concat(name, F.lit(".own")))
        ).otherwise(entry)

    return F.transform(array_column, rename)
