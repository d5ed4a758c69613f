"""Market basket analysis. A basket is the set of products in one order."""

from pyspark.sql import DataFrame, SparkSession

from martwright.frames import union_all
from martwright.operators.itemsets import Baskets
from martwright.operators.joins import lookup_join
from martwright.sources.staged import read_staged


def product_pair_affinity(
    spark: SparkSession, source: str, *, min_baskets: int = 10
) -> DataFrame:
    """Return frequent product pairs with lift and confidence in both directions, to identify bundle candidates."""
    baskets = _load_baskets(spark, source, min_baskets)
    frequent_pairs = next(baskets.frequent_sets()).selectExpr(
        "items[0] as product_a", "items[1] as product_b", "baskets"
    )
    pairs = frequent_pairs
    for side in "ab":
        item_counts = baskets.items.selectExpr(
            f"item as product_{side}", f"double(baskets) as baskets_{side}"
        )
        pairs = lookup_join(
            pairs, item_counts, [f"product_{side}"], "inner", keys_like=frequent_pairs
        )
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "baskets",
        "baskets / baskets_a as confidence_ab",
        "baskets / baskets_b as confidence_ba",
        f"baskets * {baskets.count}D / (baskets_a * baskets_b) as lift",
    )


def frequent_product_sets(
    spark: SparkSession, source: str, *, min_baskets: int = 20
) -> DataFrame:
    """Return all itemsets of two or more products found in at least ``min_baskets`` baskets, with exact support."""
    baskets = _load_baskets(spark, source, min_baskets)
    return union_all(baskets.frequent_sets()).selectExpr(
        "array_join(items, ',') as products",
        "size(items) as set_size",
        "baskets",
        f"try_divide(baskets, {baskets.count}L) as support",
    )


def _load_baskets(spark: SparkSession, source: str, min_baskets: int) -> Baskets:
    lines = read_staged(spark, source, "line_item_data_products")
    return Baskets(
        lines.selectExpr("order_id as basket", "product_id as item"), min_baskets
    )
