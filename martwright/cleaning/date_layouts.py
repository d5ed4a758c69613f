"""Parse date columns in more formats than the default cleaning supports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.cleaning.steps import (
    cast_to_string,
    find_date_columns,
    parse_timestamps,
)
from martwright.concurrency import map_concurrently
from martwright.frames import union_all
from martwright.functions.dates import parse_layout
from martwright.functions.text import quoted
from martwright.sources.staged import read_with_inferred_schema
from martwright.storage.warehouse import Warehouse

DATED_SCHEMA = "dated"

_TABLES_WITH_DATES = (
    "order_data",
    "transactional_campaign_data",
    "user_data",
    "merchant_data",
    "staff_data",
)
_DEFAULT_LAYOUTS = (
    "iso=YYYY-MM-DD",
    "month_first=M/D/YYYY",
    "day_first=D/M/YYYY",
    "year_first=YYYY/M/D",
    "compact=YYYYMMDD",
)


def normalize_date_layouts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    layouts: Sequence[str] = _DEFAULT_LAYOUTS,
) -> DataFrame:
    """Write tables with their date columns parsed to timestamps, and report how each distinct value was parsed.

    Each layout is a ``name=pattern`` string, such as ``dotted=D.M.YYYY``, and the first matching layout
    is used. A value is flagged as ambiguous if another layout parses it to a different timestamp.
    """
    patterns = {
        layout.partition("=")[0]: layout.rpartition("=")[2] for layout in layouts
    }
    if not patterns:
        raise ValueError("at least one layout is needed")
    tables = read_with_inferred_schema(spark, source, _TABLES_WITH_DATES)
    warehouse = Warehouse(spark, output)
    parsed_tables = {
        name: parse_timestamps(df, layouts=list(patterns.values()))
        for name, df in tables.items()
    }
    written_tables = map_concurrently(
        spark,
        lambda name: warehouse.write(f"{DATED_SCHEMA}.{name}", parsed_tables[name]),
        parsed_tables,
    )
    warehouse.publish(*written_tables)

    parse_attempts = [
        F.struct(
            F.lit(name).alias("layout"),
            parse_layout("raw_value", pattern).alias("parsed_time"),
        )
        for name, pattern in patterns.items()
    ]
    group_keys = ["table_name", "column_name", "raw_value"]
    return (
        union_all(
            _unpivot_date_columns(df).withColumn("table_name", F.lit(name))
            for name, df in tables.items()
        )
        .groupBy(group_keys)
        .count()
        .withColumn(
            "fits",
            F.filter(
                F.array(parse_attempts),
                lambda attempt: attempt["parsed_time"].isNotNull(),
            ),
        )
        .selectExpr(
            *group_keys,
            "get(fits, 0).layout as layout",
            "get(fits, 0).parsed_time as parsed_time",
            "size(array_distinct(fits.parsed_time)) > 1 as ambiguous",
            "count as row_count",
        )
    )


def _unpivot_date_columns(df: DataFrame) -> DataFrame:
    date_columns = find_date_columns(df)
    date_strings = df.select(
        [cast_to_string(df, name).alias(name) for name in date_columns]
    )
    return date_strings.unpivot(
        [], list(map(quoted, date_columns)), "column_name", "raw_value"
    ).dropna()
