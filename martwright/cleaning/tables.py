"""Definitions of the thirteen cleaned tables: source, cleaning recipe and warehouse table name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.cleaning import recipes
from martwright.feeds.extraction import FILE_FEEDS
from martwright.functions.naming import (
    CLEANED_SUFFIX,
    MERGED_SUFFIX,
    SOURCE_TABLE_COLUMN,
    RAW_SUFFIX,
    SOURCE_FILE,
    to_cleaned_name,
    table_name_of,
)
from martwright.operators.joins import repartition_by_keys
from martwright.sources.landing import has_landing_table, read_landing_table
from martwright.sources.staged import STAGED_SCHEMAS, read_staged, table_path
from martwright.storage.files import Location


@dataclass(frozen=True, eq=False)
class CleanedTable:
    """A raw table and its cleaning recipe. A ``merged`` table combines several files and tracks their lineage."""

    department: str
    raw_name: str
    recipe: recipes.Recipe
    merged: bool = False

    @property
    def raw_schema(self) -> str:
        return self.department + RAW_SUFFIX

    @property
    def schema(self) -> str:
        return self.raw_schema + CLEANED_SUFFIX

    @property
    def name(self) -> str:
        """The qualified ``schema.table`` name of the cleaned table in the warehouse."""
        suffix = MERGED_SUFFIX if self.merged else CLEANED_SUFFIX
        return f"{self.schema}.{self.raw_name}{suffix}"

    @property
    def arrives_as_files(self) -> bool:
        return self.raw_name in FILE_FEEDS

    @property
    def raw_table(self) -> str:
        """The qualified ``schema.table`` name of the raw table, if stored in a warehouse."""
        return f"{self.raw_schema}.{self.raw_name}"

    @property
    def raw_columns(self) -> StructType:
        """The raw table's Spark schema, with ``source_file`` as the last column."""
        name = self.raw_name
        return StructType.fromDDL(
            FILE_FEEDS[name].schema if self.arrives_as_files else STAGED_SCHEMAS[name]
        )

    def is_in(self, spark: SparkSession, source: str) -> bool:
        """Return whether the source contains the staged raw table or, for a file feed, landing files."""
        staged_location = Location(spark, table_path(source, self.raw_name))
        return staged_location.exists() or (
            self.arrives_as_files and has_landing_table(spark, source)
        )

    def read_raw(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the raw rows. An unstaged file feed falls back to the source's landing files, which must be trusted."""
        if not self.arrives_as_files:
            return read_staged(spark, source, self.raw_name)
        feed = FILE_FEEDS[self.raw_name]
        staged_location = Location(spark, table_path(source, self.raw_name))
        if staged_location.exists():
            return spark.read.schema(feed.schema).parquet(staged_location.path)
        return feed.read(read_landing_table(spark, source), allow_pickle=True)

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Clean all files in one pass. Each row includes its source file, so deduplication is per file."""
        cleaned_df = recipes.apply_recipe(raw_df, self.recipe)
        if self.merged:
            return cleaned_df.withColumn(
                SOURCE_TABLE_COLUMN, to_cleaned_name(table_name_of(SOURCE_FILE))
            )
        return cleaned_df

    def clean_by_order(self, raw_df: DataFrame) -> DataFrame:
        """Return the result of ``clean`` clustered by order ID, which reduces storage and shuffle size."""
        return self.clean_and_gather(raw_df)[0]

    def clean_and_gather(self, raw_df: DataFrame) -> tuple[DataFrame, bool]:
        """Return the ``clean_by_order`` result and whether it is partitioned by a leading ``order_id`` column.

        If the flag is true, each non-null order ID is confined to a single partition.
        """
        partitioned_df = (
            repartition_by_keys(raw_df, ["order_id"])
            if "order_id" in raw_df.columns
            else raw_df
        )
        if partitioned_df is raw_df:
            return self.clean(raw_df), False
        return (
            self.clean(partitioned_df).sortWithinPartitions("order_id"),
            raw_df.columns[0] == "order_id",
        )

    def build(self, spark: SparkSession, source: str) -> DataFrame:
        return self.clean(self.read_raw(spark, source))


ORDERS = CleanedTable(
    "operation", "order_data", recipes.build_operations_recipe([]), merged=True
)
LINE_PRICES = CleanedTable(
    "operation",
    "line_item_data_prices",
    recipes.build_operations_recipe(["price"]),
    merged=True,
)
LINE_PRODUCTS = CleanedTable(
    "operation",
    "line_item_data_products",
    recipes.build_operations_recipe([]),
    merged=True,
)
DELAYS = CleanedTable("operation", "order_delays", recipes.build_operations_recipe([]))
PRODUCTS = CleanedTable("business", "product_list", recipes.PRODUCTS)
USERS = CleanedTable("customer_management", "user_data", recipes.USERS)
USER_JOBS = CleanedTable(
    "customer_management", "user_job", recipes.USER_JOBS, merged=True
)
USER_CARDS = CleanedTable(
    "customer_management", "user_credit_card", recipes.USER_CARDS, merged=True
)
MERCHANTS = CleanedTable("enterprise", "merchant_data", recipes.MERCHANTS)
STAFF = CleanedTable("enterprise", "staff_data", recipes.STAFF)
ORDER_LINKS = CleanedTable(
    "enterprise", "order_with_merchant_data", recipes.ORDER_LINKS, merged=True
)
CAMPAIGNS = CleanedTable("marketing", "campaign_data", recipes.CAMPAIGNS)
CAMPAIGN_OFFERS = CleanedTable(
    "marketing", "transactional_campaign_data", recipes.CAMPAIGN_OFFERS
)

CLEANED_TABLES = (
    ORDERS,
    LINE_PRICES,
    LINE_PRODUCTS,
    DELAYS,
    PRODUCTS,
    USERS,
    USER_JOBS,
    USER_CARDS,
    MERCHANTS,
    STAFF,
    ORDER_LINKS,
    CAMPAIGNS,
    CAMPAIGN_OFFERS,
)


def clean_order_data(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate and merge the order files. Dates and estimated arrivals are left unparsed."""
    return ORDERS.build(spark, source)


def clean_line_prices(spark: SparkSession, source: str) -> DataFrame:
    """Parse line item prices and quantities as numbers, then deduplicate and merge the files."""
    return LINE_PRICES.build(spark, source)


def clean_product_list(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the product list, correct the misspelt product type and fill nulls."""
    return PRODUCTS.build(spark, source)


def clean_user_data(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate user accounts, parse their dates as timestamps and fill nulls."""
    return USERS.build(spark, source)


def clean_user_job(spark: SparkSession, source: str) -> DataFrame:
    """Read the user job files, deduplicate each, fill nulls and merge them."""
    return USER_JOBS.build(spark, source)


def clean_user_credit_card(spark: SparkSession, source: str) -> DataFrame:
    """Read the user credit card files, deduplicate each, standardise bank names and merge them."""
    return USER_CARDS.build(spark, source)


def clean_merchant_data(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate merchants, parse phone numbers and creation dates, and fill nulls."""
    return MERCHANTS.build(spark, source)


def clean_staff_data(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate staff, parse phone numbers and dates, correct country names and fill nulls."""
    return STAFF.build(spark, source)


def clean_order_merchant(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the files that link orders to merchants and staff, fill nulls and merge them."""
    return ORDER_LINKS.build(spark, source)


def clean_campaign_data(spark: SparkSession, source: str) -> DataFrame:
    """Split campaign records into ID, name, description and discount rate."""
    return CAMPAIGNS.build(spark, source)


def clean_campaign_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate campaign offers and parse their dates and estimated arrival days."""
    return CAMPAIGN_OFFERS.build(spark, source)
