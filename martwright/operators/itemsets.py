"""Exact, level-wise frequent itemset mining.

Two pruning rules avoid enumerating every combination in every basket:

* Every subset of a frequent itemset is frequent (the Apriori property). Candidates are therefore
  generated within a basket only by combining frequent itemsets that differ in their last item.
* If an itemset occurs in n baskets, the smallest of them is not among the n - 1 largest baskets of any
  of its items. Each item can therefore skip its n - 1 largest baskets, and the itemset still becomes a
  candidate. Candidates are then checked against the skipped baskets, so support counts remain exact.

A basket is skipped only if its item pairs would overload a task. Baskets stay in long format
throughout and are never collected into arrays.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.frames import is_small
from martwright.operators.joins import (
    repartition_by_keys,
    hot_key_rows,
    lookup_join,
    skew_aware_join,
    estimate_task_count,
)
from martwright.storage.scratch import checkpoint_rows, spilled

_ITEMSET_COLUMNS = ["prefix", "item"]


class Baskets:
    """``(basket, item)`` string pairs, prepared for mining itemsets that occur in at least ``support`` baskets.

    ``count`` is the number of baskets. ``items`` holds the frequent items, with support counts in ``baskets``.
    """

    def __init__(self, df: DataFrame, support: int):
        self._support = support
        self._contents = basket_items = spilled(
            repartition_by_keys(
                df.select("basket", "item").dropna(), ["basket"]
            ).distinct()
        )
        basket_sizes = checkpoint_rows(basket_items.groupBy("basket").count())
        self.count = basket_sizes.count()
        large_baskets = spilled(
            basket_sizes.filter(
                F.col("count") > math.isqrt(hot_key_rows(df.sparkSession))
            )
        )
        self._in_large = spilled(
            lookup_join(basket_items, large_baskets, ["basket"], "inner")
        )
        self._has_large = not large_baskets.isEmpty()
        size_desc_window = Window.partitionBy("item").orderBy(F.desc("count"), "basket")
        skipped_baskets = (
            self._in_large.withColumn("place", F.row_number().over(size_desc_window))
            .filter(F.col("place") < support)
            .groupBy("item")
            .agg(F.collect_list("basket").alias("sat_out"))
        )
        frequent_items = (
            basket_items.groupBy("item")
            .agg(F.expr("count(*) as baskets"))
            .filter(f"baskets >= {support}")
        )
        self.items = spilled(frequent_items.join(skipped_baskets, "item", "left"))

    def frequent_sets(self) -> Iterator[DataFrame]:
        """Yield frequent pairs, then triples and so on, as sorted ``items`` with support counts in ``baskets``.

        Stops after yielding the first empty DataFrame. Each itemset size is computed lazily.
        """
        candidates = self.proposed_pairs()
        while True:
            frequent_itemsets = spilled(
                self._counted(candidates).filter(f"baskets >= {self._support}")
            )
            yield frequent_itemsets.selectExpr(
                "array_append(prefix, item) as items", "baskets"
            )
            if frequent_itemsets.isEmpty():
                return
            candidates = _extend_itemsets(
                lookup_join(
                    candidates,
                    frequent_itemsets.select(*_ITEMSET_COLUMNS),
                    _ITEMSET_COLUMNS,
                    "inner",
                )
            )

    def proposed_pairs(self) -> DataFrame:
        """Return candidate pairs: one row per basket and pair of its frequent items, unless either item skips it."""
        singletons = lookup_join(
            self._contents, self.items, ["item"], "inner"
        ).selectExpr(
            "basket",
            "cast(array() as array<string>) as prefix",
            "item",
            "coalesce(sat_out, array()) as sat_out",
        )
        return _extend_itemsets(
            singletons.filter("not array_contains(sat_out, basket)")
        )

    def _counted(self, candidates: DataFrame) -> DataFrame:
        """Count each candidate's support: baskets that generated it, plus skipped baskets that contain all its items."""
        if not self._has_large:
            return candidates.groupBy(*_ITEMSET_COLUMNS).agg(
                F.expr("count(*) as baskets")
            )
        partial_counts = spilled(
            candidates.groupBy(*_ITEMSET_COLUMNS, "sat_out").agg(
                F.expr("count(*) as baskets")
            )
        )
        lookups = partial_counts.selectExpr(
            *_ITEMSET_COLUMNS, "explode(sat_out) as basket"
        ).withColumn("member", F.expr("explode(array_append(prefix, item))"))
        skipped_matches = (
            lookup_join(
                lookups,
                self._in_large.selectExpr("basket", "item as member"),
                ["basket", "member"],
                "inner",
            )
            .groupBy(*_ITEMSET_COLUMNS, "basket")
            .count()
            .filter("count > size(prefix)")
            .selectExpr(*_ITEMSET_COLUMNS, "1L as baskets")
        )
        return (
            partial_counts.drop("sat_out")
            .union(skipped_matches)
            .groupBy(*_ITEMSET_COLUMNS)
            .agg(F.expr("sum(baskets) as baskets"))
        )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate candidates by self-joining, within each basket, frequent itemsets that differ only in their last item.

    The task that generates a basket's candidates also counts them, so the task count scales with the
    number of itemsets.
    """
    itemsets = spilled(itemsets)
    num_tasks = (
        None
        if is_small(itemsets)
        else estimate_task_count(itemsets.sparkSession, itemsets.count())
    )
    right_df = itemsets.withColumnsRenamed(
        {"item": "later_item", "sat_out": "later_sat_out"}
    )
    return (
        skew_aware_join([itemsets, right_df], ["basket", "prefix"], "inner", num_tasks)
        .filter("item < later_item")
        .selectExpr(
            "basket",
            "array_append(prefix, item) as prefix",
            "later_item as item",
            "array_sort(array_union(sat_out, later_sat_out)) as sat_out",
        )
    )
