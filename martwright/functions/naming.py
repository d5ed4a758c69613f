"""Naming conventions for files, tables and schemas."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_SUFFIX = "_staging"
CLEANED_SUFFIX = "_cleaned"
MERGED_SUFFIX = "_concat"

# Lineage columns: a row's source file, and the cleaned table fragment it was merged from.
SOURCE_FILE = "source_file"
SOURCE_TABLE_COLUMN = "original_table_name"

# The exported row index: its header in source files, and its column name in staged tables.
INDEX_HEADER = "Unnamed: 0"
INDEX_COLUMN = "unnamed_0"


def extract_folder(path: Column | str) -> Column:
    """Extract the department folder, which is the first segment of a relative path."""
    return F.substring_index(path, "/", 1)


def extract_file_name(path: Column | str) -> Column:
    """Extract the last segment of a path."""
    return F.substring_index(path, "/", -1)


def to_raw_schema_name(path: Column | str) -> Column:
    """Return the name of the raw schema that a landing file is loaded into."""
    return F.concat(extract_folder(path), F.lit(RAW_SUFFIX))


def table_name_of(file_name: Column | str) -> Column:
    """Derive a table name from a file name: ``Order Data-2022.v2.xlsx`` becomes ``order_data_2022``."""
    stem = F.substring_index(file_name, ".", 1)
    for separator in " -":
        stem = F.replace(stem, F.lit(separator), F.lit("_"))
    return F.lower(stem)


def to_cleaned_name(name: Column | str) -> Column:
    """Append the cleaned suffix to a table or schema name."""
    return F.concat(name, F.lit(CLEANED_SUFFIX))


def extract_feed_name(table_name: Column | str) -> Column:
    """Derive the feed name by removing digits and trailing underscores from a table name."""
    return F.regexp_replace(F.regexp_replace(table_name, "[0-9]+", ""), r"_+\z", "")


def merged_name_of(piece_name: Column | str) -> Column:
    """Derive a fragment's merged table name: ``order_data_2_cleaned`` becomes ``order_data_concat``."""
    base_name = F.replace(piece_name, F.lit(CLEANED_SUFFIX), F.lit(""))
    return F.concat(extract_feed_name(base_name), F.lit(MERGED_SUFFIX))
