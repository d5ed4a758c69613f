"""Schemas and readers for the staged tables, which hold each department's raw rows before cleaning.

A source is a folder that contains one ``<table>.parquet`` file or folder per table.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import map_concurrently

_LINEAGE_FIELDS = "unnamed_0 bigint, source_file string"
_CONTACT_FIELDS = (
    "street string, city string, state string, country string, contact_number string"
)

STAGED_SCHEMAS = {
    "order_data": (
        f"order_id string, user_id string, estimated_arrival string, transaction_date string, {_LINEAGE_FIELDS}"
    ),
    "line_item_data_prices": f"order_id string, line_no bigint, price string, quantity string, {_LINEAGE_FIELDS}",
    "line_item_data_products": f"order_id string, line_no bigint, product_id string, {_LINEAGE_FIELDS}",
    "order_delays": f"order_id string, delay_in_days bigint, {_LINEAGE_FIELDS}",
    "product_list": f"product_id string, product_name string, product_type string, {_LINEAGE_FIELDS}",
    "user_data": (
        "user_id string, creation_date string, name string, street string, state string, city string, "
        "country string, birthdate string, gender string, device_address string, user_type string, "
        "source_file string"
    ),
    "merchant_data": f"merchant_id string, name string, {_CONTACT_FIELDS}, creation_date string, {_LINEAGE_FIELDS}",
    "staff_data": (
        f"staff_id string, name string, job_level string, {_CONTACT_FIELDS}, creation_date string, {_LINEAGE_FIELDS}"
    ),
    "order_with_merchant_data": f"order_id string, merchant_id string, staff_id string, {_LINEAGE_FIELDS}",
    "campaign_data": "campaign_record string, source_file string",
    "transactional_campaign_data": (
        "order_id string, campaign_id string, availed bigint, transaction_date string, "
        f"estimated_arrival string, {_LINEAGE_FIELDS}"
    ),
}

# Lookup tables in a source. They belong to no department and are not loaded into the warehouse.
LOOKUP_SCHEMAS = {
    "product_costs": "product_id string, unit_cost double",
    "exchange_rates": "currency string, rate_date string, dollars_per_unit double",
}


def table_path(source: str, name: str) -> str:
    """Return the Parquet path of a table in a source."""
    return f"{str(source).rstrip('/')}/{name}.parquet"


def read_staged(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a staged table or lookup table with its declared schema."""
    return spark.read.schema((STAGED_SCHEMAS | LOOKUP_SCHEMAS)[name]).parquet(
        table_path(source, name)
    )


def read_with_inferred_schema(
    spark: SparkSession, source: str, names: Iterable[str] = tuple(STAGED_SCHEMAS)
) -> dict[str, DataFrame]:
    """Read staged tables with inferred schemas, for checks that need to see undeclared columns."""
    return dict(
        map_concurrently(
            spark,
            lambda name: (name, spark.read.parquet(table_path(source, name))),
            names,
        )
    )
