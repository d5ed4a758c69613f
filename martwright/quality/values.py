"""Value-level data quality checks on the staged tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import union_all
from martwright.functions.dates import parse_time
from martwright.functions.naming import SOURCE_FILE
from martwright.functions.numbers import (
    CURRENCY_SYMBOLS,
    parse_arrival_days,
    parse_phone,
    parse_price,
    parse_quantity,
)
from martwright.functions.text import quoted
from martwright.quality.profile import QUALITY_SCHEMA
from martwright.sources.staged import read_with_inferred_schema, read_staged
from martwright.storage.warehouse import Warehouse

QUARANTINE_TABLE = f"{QUALITY_SCHEMA}.quarantine"

_OPERATIONS_TABLES = (
    "order_data",
    "line_item_data_prices",
    "line_item_data_products",
    "order_delays",
)
_PARSED_TABLES = (
    "order_data",
    "line_item_data_prices",
    "user_data",
    "merchant_data",
    "staff_data",
    "transactional_campaign_data",
)
_COLUMN_PARSERS = {
    "transaction_date": ("bad_date", parse_time),
    "creation_date": ("bad_date", parse_time),
    "birthdate": ("bad_date", parse_time),
    "price": ("bad_price", parse_price),
    "quantity": ("bad_quantity", parse_quantity),
    "estimated_arrival": ("bad_arrival", parse_arrival_days),
    "contact_number": ("bad_phone", parse_phone),
}


def detect_currency_columns(spark: SparkSession, source: str) -> DataFrame:
    """Report, per file, which string columns of the operations tables hold currency values and with which symbols.

    A single cell with a currency symbol flags the column, matching the operations cleaning rules.
    """
    # Encode the symbols as a bitmask so that the set of symbols seen can be aggregated with bit_or.
    symbol_bits = list(enumerate(sorted(CURRENCY_SYMBOLS)))
    bitmask_sql = " + ".join(
        f"if(contains(value, '{symbol}'), {1 << bit}, 0)" for bit, symbol in symbol_bits
    )
    symbols_sql = ", ".join(
        f"if(bit_get(symbols, {bit}) = 1, '{symbol}', '')"
        for bit, symbol in symbol_bits
    )

    def unpivot_string_columns(table_name: str, df: DataFrame) -> DataFrame:
        string_columns = [
            quoted(column)
            for column, dtype in df.dtypes
            if dtype == "string" and column != SOURCE_FILE
        ]
        return df.unpivot(
            SOURCE_FILE, string_columns, "column_name", "value"
        ).withColumn("table_name", F.lit(table_name))

    return (
        union_all(
            unpivot_string_columns(name, df)
            for name, df in read_with_inferred_schema(
                spark, source, _OPERATIONS_TABLES
            ).items()
        )
        .withColumn("symbols", F.expr(bitmask_sql))
        .groupBy("table_name", SOURCE_FILE, "column_name")
        .agg(
            F.expr("count(value) as filled_cells"),
            F.expr("count_if(symbols > 0) as currency_cells"),
            F.expr("bit_or(symbols) > 0 as is_currency"),
            F.expr("bit_or(symbols) as symbols"),
        )
        .withColumn("symbols", F.expr(f"concat({symbols_sql})"))
    )


def find_unparseable_values(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per unparseable value, with its column, the failure reason and the source row as JSON."""
    failures = []
    for column in df.columns:
        if column in _COLUMN_PARSERS:
            reason, parse = _COLUMN_PARSERS[column]
            failure = F.expr(
                f"struct('{column}' as column_name, {column} as raw_value, '{reason}' as reason)"
            )
            failures.append(
                F.when(F.isnotnull(column) & F.isnull(parse(column)), failure)
            )
    row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return (
        df.withColumn("failure", F.explode(F.array(*failures)))
        .filter("failure is not null")
        .select(
            F.lit(table_name).alias("table_name"),
            "failure.*",
            SOURCE_FILE,
            row_json.alias("raw_row"),
        )
    )


def quarantine_unreadable_values(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows with values that cleaning would silently coerce to null or zero, and summarize those values.

    The rows are copied to ``quality.quarantine``; the staged tables are not modified.
    """
    invalid_df = union_all(
        find_unparseable_values(name, read_staged(spark, source, name))
        for name in _PARSED_TABLES
    )
    return (
        Warehouse(spark, output)
        .replace(QUARANTINE_TABLE, invalid_df)
        .groupBy("table_name", "column_name", "raw_value", "reason")
        .agg(
            F.expr("count(*) as row_count"),
            F.expr(f"count(distinct {SOURCE_FILE}) as file_count"),
        )
    )
