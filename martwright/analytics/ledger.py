"""Canonical business entities over the staged tables, shared by all analyses and models.

The star schema retains duplicate rows, so its joins fan out. Analyses need each order and line exactly
once, and resolve conflicting records deterministically: earliest date, minimum id, maximum delay.
Each table is deduplicated to one row per key before any join.

``units`` and ``gross`` use the amount struct from ``functions.amounts``, which makes totals and ties
independent of partitioning. Currencies are not converted.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from martwright.cleaning.steps import correct_product_types
from martwright.cleaning.tables import CAMPAIGNS
from martwright.frames import is_small, union_all
from martwright.functions.amounts import coalesce_zero, total, with_line_amounts
from martwright.functions.dates import truncate_to_month, parse_time
from martwright.functions.numbers import parse_arrival_days
from martwright.functions.text import coalesce_unknown
from martwright.operators.joins import (
    detect_hot_keys_batch,
    repartition_by_keys,
    lookup_join,
)
from martwright.sources.staged import read_staged
from martwright.star.dimensions import NO_PRODUCT
from martwright.storage.scratch import spilled

_LINE_KEY = ["order_id", "line_no"]


@dataclass(frozen=True)
class Ledger:
    """Deduplicated views of one source's orders, lines, products and campaigns."""

    spark: SparkSession
    source: str
    stored_gross: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Ledger") -> "Ledger":
        """Create a ledger for ``source``, or return it unchanged if it is already a (shared) ledger."""
        return source if isinstance(source, cls) else cls(spark, source)

    def shared(self) -> "Ledger":
        """Return a copy with per-order gross materialized for reuse across analyses."""
        return replace(self, stored_gross=spilled(self._order_gross()))

    def staged(self, name: str) -> DataFrame:
        return read_staged(self.spark, self.source, name)

    def orders(self) -> DataFrame:
        """Return each order's earliest ``order_time`` and ``order_date`` and minimum ``user_id`` and ``promised_days``."""
        orders = self._per_order("order_data").agg(
            F.min(parse_time("transaction_date")).alias("order_time"),
            F.expr("min(user_id) as user_id"),
            F.min(parse_arrival_days("estimated_arrival")).alias("promised_days"),
        )
        return orders.withColumn("order_date", F.to_date("order_time"))

    def dated_orders(self) -> DataFrame:
        """Return orders with a parseable date, adding ``order_month``."""
        return (
            self.orders()
            .filter("order_time is not null")
            .withColumn("order_month", truncate_to_month("order_date"))
        )

    def buyer_orders(self) -> DataFrame:
        """Return dated orders with a non-null ``user_id``."""
        return self.dated_orders().filter("user_id is not null")

    def with_gross(self, orders: DataFrame) -> DataFrame:
        """Add each order's total ``gross``, defaulting to 0 for orders without lines."""
        order_totals = (
            self._order_gross() if self.stored_gross is None else self.stored_gross
        )
        return orders.join(order_totals, "order_id", "left").withColumn(
            "gross", F.expr(coalesce_zero("gross"))
        )

    def price_rows(self, orders: DataFrame) -> DataFrame:
        """Return the distinct raw price rows inner-joined to ``orders``."""
        return lookup_join(
            self._distinct_prices(),
            orders,
            ["order_id"],
            "inner",
            keys_like=self._prices,
        )

    def lines(self, orders: DataFrame | None = None) -> DataFrame:
        """Return the distinct price rows with ``units``, ``gross`` and the minimum ``product_id`` of their line.

        If ``orders`` is given (one row per order), the lines are inner-joined to it.
        """
        match_products = (
            _match_products_by_join if self._has_hot_order else _match_products_by_sort
        )
        lines = match_products(self._prices, self._line_products)
        if orders is not None:
            lines = self._with_orders(lines, orders)
        return with_line_amounts(lines)

    def products(self) -> DataFrame:
        """Return each catalog product's minimum ``product_name`` and minimum corrected type as ``listed_type``."""
        catalog = correct_product_types(
            self.staged("product_list").filter("product_id is not null")
        )
        return catalog.groupBy("product_id").agg(
            F.expr("min(product_name) as product_name"),
            F.expr("min(product_type) as listed_type"),
        )

    def with_product_type(self, df: DataFrame) -> DataFrame:
        """Add ``product_type``, using ``UNKNOWN`` for null types and "No Product" for products not in the catalog."""
        product_types = self.products().select(
            "product_id", coalesce_unknown("listed_type").alias("product_type")
        )
        return self.with_product(df, product_types).fillna(NO_PRODUCT, ["product_type"])

    def with_product(self, df: DataFrame, products: DataFrame) -> DataFrame:
        """Join lines or line aggregates to a lookup table with one row per product."""
        hot_keys = (
            None
            if is_small(self.staged("product_list"))
            else self._crowded["product_id"]
        )
        return lookup_join(
            df,
            products,
            ["product_id"],
            keys_like=self._line_products,
            crowded=hot_keys,
        )

    def sellers(self) -> DataFrame:
        """Return each order's minimum ``merchant_id`` and minimum ``staff_id``."""
        return self._per_order("order_with_merchant_data").agg(
            F.expr("min(merchant_id) as merchant_id"),
            F.expr("min(staff_id) as staff_id"),
        )

    def with_delay(self, orders: DataFrame) -> DataFrame:
        """Add each order's maximum ``delay`` in days, defaulting to 0."""
        delays = self._per_order("order_delays").agg(
            F.expr("max(delay_in_days) as delay")
        )
        return orders.join(delays, "order_id", "left").fillna(0, ["delay"])

    def chosen_offers(self) -> DataFrame:
        """Select one offer (``campaign_id``, ``availed``) per order, preferring availed offers, then the minimum id."""
        any_availed_sql = "bool_or(availed <=> 1)"
        return self._per_order("transactional_campaign_data").agg(
            F.expr(
                f"if({any_availed_sql}, min(if(availed = 1, campaign_id, null)), min(campaign_id)) as campaign_id"
            ),
            F.expr(f"{any_availed_sql} as availed"),
        )

    def campaigns(self) -> DataFrame:
        """Return the minimum ``campaign_name`` and maximum ``discount`` per cleaned campaign id."""
        return (
            CAMPAIGNS.build(self.spark, self.source)
            .groupBy(F.expr("CAMPAIGN_ID as campaign_id"))
            .agg(
                F.expr("min(CAMPAIGN_NAME) as campaign_name"),
                F.expr("max(DISCOUNT) as discount"),
            )
        )

    def user_profiles(self) -> DataFrame:
        """Return each user's minimum ``user_type`` and minimum ``country``."""
        return (
            self.staged("user_data")
            .groupBy("user_id")
            .agg(
                F.expr("min(user_type) as user_type"), F.expr("min(country) as country")
            )
        )

    def _per_order(self, table_name: str) -> GroupedData:
        return (
            self.staged(table_name).filter("order_id is not null").groupBy("order_id")
        )

    @cached_property
    def _prices(self) -> DataFrame:
        prices = self.staged("line_item_data_prices").filter("order_id is not null")
        return prices.select(*_LINE_KEY, "price", "quantity")

    @cached_property
    def _line_products(self) -> DataFrame:
        return (
            self.staged("line_item_data_products")
            .select(*_LINE_KEY, "product_id")
            .dropna()
        )

    @cached_property
    def _crowded(self) -> dict[str, dict[int, int]]:
        """Hot keys in the lines by column: ``order_id``, plus ``product_id`` if the catalog is too large to broadcast."""
        dfs_by_key = {"order_id": union_all([self._prices, self._line_products])}
        if not is_small(self.staged("product_list")):
            dfs_by_key["product_id"] = self._line_products
        return dict(
            zip(
                dfs_by_key,
                detect_hot_keys_batch([(df, [key]) for key, df in dfs_by_key.items()]),
            )
        )

    @property
    def _has_hot_order(self) -> bool:
        return bool(self._crowded["order_id"])

    def _distinct_prices(self) -> DataFrame:
        return repartition_by_keys(self._prices, ["order_id"]).distinct()

    def _order_gross(self) -> DataFrame:
        return (
            with_line_amounts(self._distinct_prices())
            .groupBy("order_id")
            .agg(F.expr(f"{total('gross')} as gross"))
        )

    def _with_orders(self, lines: DataFrame, orders: DataFrame) -> DataFrame:
        if self._has_hot_order:
            return lookup_join(
                lines, orders, ["order_id"], "inner", keys_like=self._prices
            )
        return lines.join(orders, "order_id")


def sum_sales(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum ``units`` and ``gross``, grouped by ``keys``."""
    return lines.groupBy(*keys).agg(
        F.expr(f"{total('units')} as units"), F.expr(f"{total('gross')} as gross")
    )


def _match_products_by_join(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Join distinct price rows to their line's minimum ``product_id``. Every step tolerates ``order_id`` skew."""
    min_products = products.groupBy(_LINE_KEY).agg(
        F.expr("min(product_id) as product_id")
    )
    return lookup_join(prices.distinct(), min_products, _LINE_KEY, keys_like=prices)


def _match_products_by_sort(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``_match_products_by_join`` in a single shuffle whose ``order_id`` partitioning later steps can reuse.

    Within a line, product rows sort first by ascending id, and duplicate price rows share a rank.
    """
    unioned = union_all(
        [prices.withColumn("priced", F.lit(True)), products]
    ).repartition("order_id")
    line_window = Window.partitionBy(_LINE_KEY).orderBy(
        "priced", "product_id", "price", "quantity"
    )
    min_product_id = F.first("product_id").over(
        line_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_first = F.row_number().over(line_window) == F.rank().over(line_window)
    matched = unioned.withColumns({"product_id": min_product_id, "is_first": is_first})
    return matched.filter("priced and is_first").drop("priced", "is_first")
