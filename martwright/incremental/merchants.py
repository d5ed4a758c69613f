"""A merchant dimension with one row per merchant and surrogate keys that are stable across loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.cleaning.tables import MERCHANTS
from martwright.frames import union_all
from martwright.functions.text import UNKNOWN
from martwright.operators.ordering import add_row_numbers
from martwright.star.dimensions import MERCHANT
from martwright.storage.scratch import checkpoint_rows
from martwright.storage.warehouse import Warehouse

CURRENT_MERCHANTS_TABLE = "current.dim_merchant"

_KEY, _ID = MERCHANT.key, MERCHANT.natural_id
_ATTRIBUTES = ["NAME", "COUNTRY", "CONTACT_NUMBER", "CREATION_DATE"]
_DIM_MERCHANT_SCHEMA = f"""
    {_KEY} bigint, {_ID} string, MERCHANT_NAME string, MERCHANT_COUNTRY string,
    MERCHANT_CONTACT_NUMBER bigint, MERCHANT_CREATION_DATE timestamp_ntz, last_action string
"""


def upsert_merchants(incoming_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert cleaned merchant rows into the stored dimension and return the result.

    Existing merchants take the attributes of their latest incoming row and keep their surrogate keys,
    so existing facts stay valid. New merchants get sequential keys after the current maximum.
    """
    warehouse.declare(CURRENT_MERCHANTS_TABLE, _DIM_MERCHANT_SCHEMA)
    existing_df = warehouse.read(CURRENT_MERCHANTS_TABLE)
    latest_df = checkpoint_rows(
        incoming_df.filter(F.col(_ID) != UNKNOWN)
        .groupBy(_ID)
        .agg(
            F.expr(
                "max(struct(CREATION_DATE, NAME, COUNTRY, CONTACT_NUMBER)) as latest"
            )
        )
        .selectExpr(_ID, *(f"latest.{name} as MERCHANT_{name}" for name in _ATTRIBUTES))
    )
    next_key = existing_df.selectExpr(f"coalesce(max({_KEY}), 0) + 1").first()[0]
    dfs_by_action = {
        "kept": existing_df.join(latest_df, _ID, "left_anti"),
        "updated": latest_df.join(existing_df.select(_ID, _KEY), _ID),
        "inserted": add_row_numbers(
            latest_df.join(existing_df, _ID, "left_anti"), _KEY, next_key
        ),
    }
    merged_df = union_all(
        df.withColumn("last_action", F.lit(action))
        for action, df in dfs_by_action.items()
    )
    return warehouse.replace(
        CURRENT_MERCHANTS_TABLE, merged_df.select(existing_df.columns)
    )


def upsert_dim_merchant(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    second_load_from: str = "2020-01-01",
) -> DataFrame:
    """Load merchant rows that are undated or predate a cutoff, then upsert the rest with stable surrogate keys."""
    warehouse = Warehouse(spark, output)
    merchants_df = MERCHANTS.build(spark, source)
    is_second_load = F.coalesce(
        F.col("CREATION_DATE") >= F.lit(second_load_from).cast("timestamp_ntz"),
        F.lit(False),
    )
    upsert_merchants(merchants_df.filter(~is_second_load), warehouse)
    return upsert_merchants(merchants_df.filter(is_second_load), warehouse)
