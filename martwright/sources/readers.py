"""Cell-level readers, one per format, for inspecting landing files without loading them into the warehouse.

Every reader returns one row per file, data row and column, including null cells. Numbers go in
``number_value`` and strings in ``text_value``. Unreadable files produce no rows.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.decoding import (
    DATA_ROW_FILTER,
    PICKLE_SUFFIXES,
    decode_files,
    is_landing_file,
)
from martwright.sources.landing import landing_files


def cell_rows(df: DataFrame, *, with_time: bool = False) -> DataFrame:
    """Explode a DataFrame with ``file_path``, ``row_no`` and ``cells`` columns into one row per cell."""
    value_exprs = [
        "if(number is null, text, null) as text_value",
        "number as number_value",
    ]
    if with_time:
        value_exprs.append("`time` as time_value")
    cells_df = df.selectExpr("file_path", "row_no", "inline(cells)")
    return cells_df.selectExpr(
        "file_path", "row_no", "name as column_name", *value_exprs
    )


def read_cells(
    files_df: DataFrame, *suffixes: str, allow_pickle: bool = False
) -> DataFrame:
    """Decode the landing files that have one of the given suffixes and return one row per cell."""
    decoded_df = decode_files(
        files_df.where(is_landing_file(suffixes)), suffixes, allow_pickle=allow_pickle
    )
    return cell_rows(decoded_df.where(DATA_ROW_FILTER))


def read_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Read CSV files. Tokens such as ``NA`` become null, and all-numeric columns are cast to numbers."""
    return read_cells(landing_files(spark, source), "csv")


def read_json_files(spark: SparkSession, source: str) -> DataFrame:
    """Read record-oriented or column-oriented JSON files. Values keep their JSON types."""
    return read_cells(landing_files(spark, source), "json")


def read_excel_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the first sheet of each Excel file. Cells keep their stored types, regardless of display format."""
    return read_cells(landing_files(spark, source), "xlsx")


def read_html_tables(spark: SparkSession, source: str) -> DataFrame:
    """Read the first table of each HTML file, stripping markup and inferring types as for CSV."""
    return read_cells(landing_files(spark, source), "html")


def read_parquet_files(spark: SparkSession, source: str) -> DataFrame:
    """Read Parquet files whose schemas may differ from file to file."""
    return read_cells(landing_files(spark, source), "parquet")


def read_pickle_files(spark: SparkSession, source: str) -> DataFrame:
    """Read pickled pandas DataFrames. Only call this on a trusted source."""
    return read_cells(landing_files(spark, source), *PICKLE_SUFFIXES, allow_pickle=True)
