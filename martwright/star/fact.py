"""The order fact table: orders joined to their line items, delays, offers and sellers, with dimension keys.

Natural IDs are replaced with surrogate keys in each input first, and the inputs are joined on order ID last.
The fanned-out rows therefore go through no further joins and are written by the tasks that produce them.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.cleaning import tables
from martwright.cleaning.tables import CleanedTable
from martwright.concurrency import map_concurrently
from martwright.frames import is_small, union_all
from martwright.operators.fan_out import numbered_left_joins
from martwright.operators.joins import (
    detect_hot_keys_batch,
    lookup_join,
    skew_aware_join,
)
from martwright.star.dimensions import (
    CAMPAIGN,
    DIMENSIONS,
    MERCHANT,
    NO_MATCH_KEY,
    PRODUCT,
    STAFF,
    STAR_SCHEMA,
    USER,
    Dimension,
)
from martwright.storage.scratch import spilled

FACT_KEY = "ORDER_REFERENCE_NUMBER"

# Promo labels for redeemed offers, unredeemed offers and all other cases.
AVAILED = "Availed"
NOT_AVAILED = "Not Availed"
NOT_APPLICABLE = "Not Applicable"

# With at most this many dimension rows per natural ID, join fan-out is too small to need exact key counts.
_MAX_VERSIONS_PER_ID = 32

# Non-null join key that sorts like the order ID with nulls last.
_ORDER_JOIN_KEY = "_order"
_ORDER_JOIN_KEY_SQL = f"coalesce(concat('0', order_id), '1') as {_ORDER_JOIN_KEY}"
_ORDER_ID_SQL = f"if({_ORDER_JOIN_KEY} = '1', null, substring({_ORDER_JOIN_KEY}, 2))"


class Grain(Enum):
    """The grain of the fact table. Each value is the corresponding table name.

    At ``ORDER`` grain an order's prices are cross-joined with its products, so n line items produce
    n * n rows and monetary totals are overstated. At ``LINE`` grain each price joins to its own product.
    """

    ORDER = f"{STAR_SCHEMA}.fact_order"
    LINE = f"{STAR_SCHEMA}.fact_order_lines"


@dataclass(frozen=True, eq=False)
class FactInput:
    """A cleaned input to the fact table, with the value columns to select and the dimensions to look up."""

    table: CleanedTable
    values: Sequence[str]
    dimensions: Sequence[Dimension] = ()

    @property
    def columns(self) -> list[str]:
        """The columns of the cleaned table that the fact table requires."""
        return list(
            dict.fromkeys(
                ["order_id", *self.values, *(dim.natural_id for dim in self.dimensions)]
            )
        )

    def keyed(
        self,
        cleaned_df: DataFrame,
        key_lookups: Mapping[Dimension, DataFrame],
        fan_out_entities: Collection[str],
    ) -> DataFrame:
        """Replace the natural IDs in materialized cleaned rows with surrogate keys.

        Hot keys for all large dimensions are detected in one pass. The result is read more than once, so it
        is materialized if it requires a shuffle. It is sorted by order ID first, as adjacent IDs compress well.
        """
        if self.table is not tables.ORDERS:
            cleaned_df = cleaned_df.filter("order_id is not null")
        df = cleaned_df.selectExpr(
            _ORDER_JOIN_KEY_SQL,
            *self.values,
            *(dim.natural_id for dim in self.dimensions),
        )
        large_dims = [dim for dim in self.dimensions if not is_small(key_lookups[dim])]
        hot_keys = dict(
            zip(
                large_dims,
                detect_hot_keys_batch([(df, [dim.natural_id]) for dim in large_dims]),
            )
        )
        for dim in self.dimensions:
            if dim.entity in fan_out_entities:
                df = skew_aware_join([df, key_lookups[dim]], [dim.natural_id])
            else:
                df = lookup_join(
                    df, key_lookups[dim], [dim.natural_id], crowded=hot_keys.get(dim)
                )
        df = df.drop(*(dim.natural_id for dim in self.dimensions))
        if large_dims or any(dim.entity in fan_out_entities for dim in self.dimensions):
            return spilled(df.sortWithinPartitions(_ORDER_JOIN_KEY), compact=True)
        return df


ORDERS = FactInput(tables.ORDERS, ["estimated_arrival", "transaction_date"], [USER])
PRICES = FactInput(tables.LINE_PRICES, ["line_no", "price", "quantity"])
PRODUCTS = FactInput(tables.LINE_PRODUCTS, ["line_no"], [PRODUCT])
DELAYS = FactInput(tables.DELAYS, ["delay_in_days"])
OFFERS = FactInput(tables.CAMPAIGN_OFFERS, ["availed"], [CAMPAIGN])
SELLERS = FactInput(tables.ORDER_LINKS, [], [STAFF, MERCHANT])

FACT_INPUTS = (ORDERS, PRICES, PRODUCTS, DELAYS, OFFERS, SELLERS)


def promo_label(availed: Column) -> Column:
    """Map a campaign offer's ``availed`` flag to its promo label."""
    return (
        F.when(availed == 1, AVAILED)
        .when(availed == 0, NOT_AVAILED)
        .otherwise(NOT_APPLICABLE)
    )


def build_fact(
    input_dfs: Mapping[FactInput, DataFrame],
    dimension_dfs: Mapping[Dimension, DataFrame],
    grain: Grain = Grain.ORDER,
) -> DataFrame:
    """Build the fact table from materialized inputs and dimensions. All order rows are kept, and duplicates fan out."""
    return build_facts(input_dfs, dimension_dfs, grain)[0]


def build_facts(
    input_dfs: Mapping[FactInput, DataFrame],
    dimension_dfs: Mapping[Dimension, DataFrame],
    grain: Grain = Grain.ORDER,
    conditions: Sequence[Column] = (),
) -> list[DataFrame]:
    """Return the full fact table, followed by one fact table per condition for the matching cleaned order rows.

    Surrogate key lookups and shuffles run once and are shared by all results.
    """
    spark = input_dfs[ORDERS].sparkSession
    subsets = {f"_subset{i}": condition for i, condition in enumerate(conditions)}
    key_lookups = {
        dim: dimension_dfs[dim].select(dim.natural_id, dim.key) for dim in DIMENSIONS
    }
    fan_out_entities = _find_heavily_versioned_entities(key_lookups, input_dfs)

    def add_surrogate_keys(fact_input: FactInput) -> DataFrame:
        subset_flags = subsets if fact_input is ORDERS else {}
        return replace(fact_input, values=[*fact_input.values, *subset_flags]).keyed(
            input_dfs[fact_input].withColumns(subset_flags),
            key_lookups,
            fan_out_entities,
        )

    keyed_dfs = dict(
        zip(input_dfs, map_concurrently(spark, add_surrogate_keys, input_dfs))
    )
    key_columns = {
        dim.key: (
            F.coalesce(dim.key, F.lit(NO_MATCH_KEY)) if dim.no_match else F.col(dim.key)
        )
        for dim in DIMENSIONS
    }
    columns = {
        **key_columns,
        "ORDER_ID": F.expr(_ORDER_ID_SQL),
        "ORDER_ESTIMATED_ARRIVAL": F.col("estimated_arrival"),
        "ORDER_TRANSACTION_DATE": F.col("transaction_date"),
        "ORDER_PRICE": F.zeroifnull("price"),
        "ORDER_QUANTITY": F.zeroifnull("quantity"),
        "DELAY_IN_DAYS": F.zeroifnull("delay_in_days"),
        "ORDER_W_PROMO": promo_label(F.col("availed")),
    }
    if grain is Grain.LINE:
        join_dfs = [
            keyed_dfs[fact_input]
            for fact_input in (ORDERS, DELAYS, OFFERS, SELLERS, PRODUCTS, PRICES)
        ]
        return numbered_left_joins(
            join_dfs, _ORDER_JOIN_KEY, columns, FACT_KEY, "line_no", list(subsets)
        )
    # Join in output column order so the fanned-out rows need little sorting.
    join_dfs = [
        keyed_dfs[fact_input].drop("line_no")
        for fact_input in (ORDERS, PRODUCTS, OFFERS, SELLERS, PRICES, DELAYS)
    ]
    return numbered_left_joins(
        join_dfs, _ORDER_JOIN_KEY, columns, FACT_KEY, subsets=list(subsets)
    )


def _find_heavily_versioned_entities(
    dimension_dfs: Mapping[Dimension, DataFrame],
    input_dfs: Mapping[FactInput, DataFrame],
) -> set[str]:
    """Return the entities for which the inputs reference a natural ID with more than ``_MAX_VERSIONS_PER_ID`` rows."""
    id_dfs = (
        df.selectExpr(f"'{dim.entity}' as entity", f"{dim.natural_id} as id")
        for dim, df in dimension_dfs.items()
    )
    heavy_ids_df = (
        union_all(id_dfs)
        .groupBy("entity", "id")
        .count()
        .filter(F.col("count") > _MAX_VERSIONS_PER_ID)
    )
    candidate_entities = {
        row.entity for row in heavy_ids_df.select("entity").distinct().collect()
    }

    def references_heavy_id(dim: Dimension, df: DataFrame) -> bool:
        referenced_ids_df = df.selectExpr(f"{dim.natural_id} as id").distinct()
        return not referenced_ids_df.join(
            heavy_ids_df.filter(F.col("entity") == dim.entity), "id", "left_semi"
        ).isEmpty()

    dim_input_pairs = (
        (dim, df)
        for fact_input, df in input_dfs.items()
        for dim in fact_input.dimensions
    )
    return {
        dim.entity
        for dim, df in dim_input_pairs
        if dim.entity in candidate_entities and references_heavy_id(dim, df)
    }
