"""Distributed row numbers, ranks and running aggregates that avoid single-task bottlenecks.

A plain window function processes each window partition in a single task. These functions split the
sorted rows into blocks, process each block independently, then add the aggregate of the preceding blocks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.frames import is_small
from martwright.functions.text import quoted
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import checkpoint_rows

RANGE_COLUMN = "_range"

Number = int | float | Decimal

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_INDEX_MASK = (1 << 33) - 1
_MAX_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class RunningAggregate:
    """A running sum, min or max over the rows strictly before each row, or strictly after it if ``after`` is set."""

    name: str
    kind: Literal["sum", "min", "max"]
    value: Column
    after: bool = False

    def aggregate(self, value: Column) -> Column:
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](value)

    def combine(self, within_block: Column, across_blocks: Column) -> Column:
        if self.kind == "sum":
            return F.zeroifnull(within_block) + F.zeroifnull(across_blocks)
        return (F.least if self.kind == "min" else F.greatest)(
            within_block, across_blocks
        )

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        sort_order = [F.desc(name) if self.after else F.asc(name) for name in order_by]
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window)


def asc_nulls_last(names: Sequence[str]) -> list[Column]:
    """Return the sort order used for all keys: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(quoted(name)) for name in names]


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_INDEX_MASK)


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows into range partitions of similar size, with the zero-based partition ID in ``RANGE_COLUMN``.

    Ties are broken by source partition ID, so even heavily duplicated rows are spread out. The result
    is checkpointed because Spark would sample different range boundaries on each recomputation.
    """
    return checkpoint_rows(
        df.withColumn(RANGE_COLUMN, F.spark_partition_id())
        .repartitionByRange(*order_by, RANGE_COLUMN)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                RANGE_COLUMN: F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def add_row_numbers(df: DataFrame, name: str, first: int = 1) -> DataFrame:
    """Prepend a column of consecutive row numbers, ordered by all existing columns."""
    partitioned_df = range_partition(df, asc_nulls_last(df.columns))
    row_number = F.col("_place").bitwiseAND(_PARTITION_ROW_INDEX_MASK) + first
    if partitioned_df.rdd.getNumPartitions() > 1:
        prefix_sums, _ = _compute_range_prefix_sums(partitioned_df, {name: F.lit(1)})
        row_number += prefix_sums[name]
    return partitioned_df.select(row_number.alias(name), "*").drop(
        RANGE_COLUMN, "_place"
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> tuple[DataFrame, dict[str, Number]]:
    """Add each value's running total, excluding the current row, and also return the grand totals.

    A window would reshuffle the sorted partitions, so each one is summed in place in Arrow batches.
    """
    partitioned_df = range_partition(df, order_by)
    prefix_sums, totals = _compute_range_prefix_sums(partitioned_df, values)
    sum_types = dict(
        partitioned_df.select([prefix_sums[name].alias(name) for name in values]).dtypes
    )
    values_df = partitioned_df.withColumns(
        {
            name: F.zeroifnull(value).cast(sum_types[name])
            for name, value in values.items()
        }
    )
    values_df = values_df.drop("_place")
    names = list(values)

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names:
                field_index = batch.schema.get_field_index(name)
                with localcontext(prec=_MAX_DECIMAL_PRECISION):
                    sums = np.cumsum(
                        np.insert(
                            batch[name].to_numpy(zero_copy_only=False),
                            0,
                            running_totals[name],
                        )
                    )
                batch = batch.set_column(
                    field_index,
                    batch.schema.field(field_index),
                    pa.array(sums[:-1], batch[name].type),
                )
                running_totals[name] = sums[-1]
            yield batch

    local_sums_df = values_df.mapInArrow(accumulate_partition, values_df.schema)
    return (
        local_sums_df.withColumns(
            {name: prefix_sums[name] + F.col(name) for name in names}
        ).drop(RANGE_COLUMN),
        totals,
    )


def add_running_aggregates_by_block(
    df: DataFrame,
    group_by: Sequence[str],
    block_col: str,
    order_by: Sequence[str],
    *aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within groups, so that a task holds only one block of a group at a time.

    ``block_col`` must be non-decreasing in ``order_by`` order, such as the month of a timestamp.
    """
    block_keys = [*group_by, block_col]
    block_aggregates = (
        df.groupBy(*block_keys)
        .agg(*(agg.aggregate(agg.value).alias(agg.name) for agg in aggregates))
        .withColumns(
            {
                agg.name: agg.over(F.col(agg.name), group_by, [block_col])
                for agg in aggregates
            }
        )
    )
    return df.join(block_aggregates, block_keys, "left").withColumns(
        {
            agg.name: agg.combine(
                agg.over(agg.value, block_keys, order_by), F.col(agg.name)
            )
            for agg in aggregates
        }
    )


def add_running_aggregates_by_range(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within groups of any size, using sorted range partitions as the blocks."""
    partitioned_df = range_partition(df, [*group_by, *order_by])
    return add_running_aggregates_by_block(
        partitioned_df, group_by, RANGE_COLUMN, ["_place"], *aggregates
    ).drop(RANGE_COLUMN, "_place")


def add_group_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add row numbers within each group, starting at 1."""
    indexed_df = add_running_aggregates_by_range(
        df, group_by, order_by, RunningAggregate(name, "sum", F.lit(1))
    )
    return indexed_df.withColumn(name, F.col(name) + 1)


def rank_descending(
    df: DataFrame, value_col: str, name: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank within its group by descending value. As with SQL ``RANK``, ties share a rank.

    ``df`` is read twice unless it is small enough to broadcast. The group and value columns must not be null.
    """
    if is_small(df):
        return df.withColumn(
            name,
            F.rank()
            .over(Window.partitionBy(*group_by).orderBy(F.desc(value_col)))
            .cast("bigint"),
        )
    value_counts = df.groupBy(*group_by, value_col).count()
    if group_by:
        preceding_counts = add_running_aggregates_by_range(
            value_counts,
            group_by,
            [F.desc(value_col)],
            RunningAggregate(name, "sum", F.col("count")),
        )
    else:
        preceding_counts, _ = add_running_totals(
            value_counts, [F.desc(value_col)], **{name: F.col("count")}
        )
    return lookup_join(
        df,
        preceding_counts.select(*group_by, value_col, (F.col(name) + 1).alias(name)),
        [*group_by, value_col],
    )


def compute_exact_quantiles(df: DataFrame, value: Column, num_buckets: int) -> list:
    """Return the exact quantiles that split the sorted values into ``num_buckets`` equal-frequency buckets.

    Returns ``num_buckets - 1`` values, which may repeat if many rows tie, or an empty list if there are no rows.
    """
    value_counts, totals = add_running_totals(
        df.groupBy(value.alias("value")).count(), ["value"], below=F.col("count")
    )
    if not totals["below"]:
        return []
    target_ranks = [
        -(-totals["below"] * bucket // num_buckets) for bucket in range(1, num_buckets)
    ]
    quantiles_df = value_counts.withColumn(
        "place", F.explode(F.lit(target_ranks))
    ).filter("place between below + 1 and below + count")
    return sorted(row.value for row in quantiles_df.select("value").collect())


def _compute_range_prefix_sums(
    partitioned_df: DataFrame, values: dict[str, Column]
) -> tuple[dict[str, Column], dict[str, Number]]:
    """Return each value's sum over the range partitions preceding a row's own, and its grand total.

    Collects one row per range to the driver, which is bounded by the number of shuffle partitions.
    """
    range_sums_df = partitioned_df.groupBy(RANGE_COLUMN).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    sums_by_range = {row[RANGE_COLUMN]: row.asDict() for row in range_sums_df.collect()}
    prefix_sums, totals = {}, {}
    for name, data_type in range_sums_df.dtypes[1:]:
        sums = (
            sums_by_range.get(index, {}).get(name) or 0
            for index in range(max(sums_by_range, default=0) + 1)
        )
        with localcontext(prec=_MAX_DECIMAL_PRECISION):
            *offsets, totals[name] = accumulate(sums, initial=0)
        offsets_csv = ",".join(map(str, offsets))
        prefix_sums[name] = F.expr(
            f"cast(split('{offsets_csv}', ',') as array<{data_type}>)[{RANGE_COLUMN}]"
        )
    return prefix_sums, totals
