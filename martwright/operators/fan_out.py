"""Many-to-many join that assigns consecutive row numbers without shuffling its output."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from martwright.frames import create_literal_df, union_all
from martwright.operators.joins import (
    HOT_KEY_ROWS_SETTING,
    plan_hot_key_salts,
    compute_join_sizes,
    estimate_key_skew,
    salted_join,
    skew_aware_join,
    estimate_task_count,
)
from martwright.operators.ordering import (
    RANGE_COLUMN,
    asc_nulls_last,
    add_group_row_numbers,
    row_index_in_partition,
    add_running_totals,
)
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import checkpoint_rows, spilled

_ROWS_PER_TASK = 5_000_000
_MAX_BUNDLED_ROWS = 200_000
_BUNDLES_PER_BATCH = 5_000

# Maximum ratio of a range partition's output row count to the average.
_MAX_RANGE_SKEW = 4


def numbered_left_join(
    sides: Sequence[DataFrame],
    key: str,
    columns: Mapping[str, Column],
    name: str,
    paired_by: str | None = None,
) -> DataFrame:
    """Left-join the first side to the others and add row numbers ordered by key, then by ``columns``.

    If ``paired_by`` is set, the last two sides are first full-joined on the key and that column.

    The output can be many times larger than the inputs, so shuffling it would cost more than the join
    itself. Instead, the inputs are range-partitioned by key in one shuffle, and each key's rows are
    collected into a bundle with one array per side. The array sizes determine each partition's starting
    row number, so the task that explodes a partition can also number it. Falls back to a salted join
    only if a key is too large for this approach.

    The sides are read more than once, and the join key must not be null.
    """
    return numbered_left_joins(sides, key, columns, name, paired_by)[0]


def numbered_left_joins(
    sides: Sequence[DataFrame],
    key: str,
    columns: Mapping[str, Column],
    name: str,
    paired_by: str | None = None,
    subsets: Sequence[str] = (),
) -> list[DataFrame]:
    """Run ``numbered_left_join`` for the entire first side and then for each subset, sharing one shuffle.

    Each subset is the name of a boolean column on the first side. Results are numbered independently.
    """
    results = _join_via_bundles(sides, key, columns, name, paired_by, subsets)
    if results is not None:
        return results
    if paired_by:
        sides = [
            *sides[:-2],
            spilled(
                skew_aware_join(sides[-2:], [key, paired_by], "full").drop(paired_by)
            ),
        ]
    left_dfs = [sides[0], *(sides[0].filter(F.col(subset)) for subset in subsets)]
    return [
        _join_via_salting([left_df, *sides[1:]], key, columns, name)
        for left_df in left_dfs
    ]


def _join_via_bundles(
    sides: Sequence[DataFrame],
    key: str,
    columns: Mapping[str, Column],
    name: str,
    paired_by: str | None,
    subsets: Sequence[str],
) -> list[DataFrame] | None:
    """Return the numbered joins, or None if a key or range partition would overload its task."""
    spark, array_cols = sides[0].sparkSession, [
        f"_side{index}" for index in range(len(sides))
    ]
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, None) or _ROWS_PER_TASK)
    total_rows, max_key_rows = estimate_key_skew(
        union_all(side.select(key) for side in sides), [key]
    )
    if max_key_rows > min(threshold, _MAX_BUNDLED_ROWS):
        return None

    num_tasks = estimate_task_count(spark, total_rows)
    bundles = _bundle_by_key(dict(zip(array_cols, sides)), key, num_tasks).withColumn(
        "_is_hot", _count_combinations(array_cols) > threshold
    )
    if paired_by:
        pairs = _full_join_arrays(
            dict(
                zip(array_cols[-2:], (side.drop(key, paired_by) for side in sides[-2:]))
            ),
            paired_by,
        )
        bundles, array_cols = bundles.withColumn(
            "_pairs", F.when(~F.col("_is_hot"), pairs)
        ), [*array_cols[:-2], "_pairs"]
    bundles = checkpoint_rows(
        bundles.filter(F.size(array_cols[0]) > 0)
        .select(key, "_is_hot", *array_cols)
        .withColumns(
            {
                RANGE_COLUMN: F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    bundle_dfs = [
        bundles,
        *(_filter_bundles(bundles, array_cols[0], subset) for subset in subsets),
    ]
    offset_dfs = [
        _compute_range_offsets(df, array_cols, threshold, num_tasks)
        for df in bundle_dfs
    ]
    if any(offsets is None for offsets in offset_dfs):
        return None
    return [
        _explode_bundles(df.join(offsets, RANGE_COLUMN), array_cols, columns, name)
        for df, offsets in zip(bundle_dfs, offset_dfs)
    ]


def _filter_bundles(bundles: DataFrame, array_col: str, subset: str) -> DataFrame:
    """Filter an array column to the entries in the subset, dropping bundles where none remain."""
    return bundles.withColumn(
        array_col, F.filter(array_col, lambda entry: entry[subset])
    ).filter(F.size(array_col) > 0)


def _compute_range_offsets(
    bundles: DataFrame, array_cols: Sequence[str], threshold: int, num_tasks: int
) -> DataFrame | None:
    """Return each range's starting row number as ``_first``, or None if a key or range produces too many rows."""
    output_rows = F.sum(
        F.when(~F.col("_is_hot"), _count_combinations(array_cols)).cast("bigint")
    )
    range_stats = sorted(
        bundles.groupBy(RANGE_COLUMN)
        .agg(output_rows.alias("size"), F.bool_or("_is_hot").alias("is_hot"))
        .collect()
    )
    sizes = [row.size for row in range_stats]
    if any(row.is_hot for row in range_stats) or max(sizes, default=0) > max(
        threshold, _MAX_RANGE_SKEW * sum(sizes) / num_tasks
    ):
        return None

    offsets = zip(
        (row[RANGE_COLUMN] for row in range_stats), accumulate(sizes, initial=1)
    )
    return F.broadcast(
        create_literal_df(
            bundles.sparkSession, offsets, f"{RANGE_COLUMN} int, _first bigint"
        )
    )


def _explode_bundles(
    df: DataFrame, array_cols: Sequence[str], columns: Mapping[str, Column], name: str
) -> DataFrame:
    """Explode each bundle into the cross product of its arrays, numbering rows from the range's ``_first``."""
    for array_col in array_cols:
        df = df.select("*", F.inline_outer(array_col))
    return (
        df.select(
            "_place",
            "_first",
            *(value.alias(column) for column, value in columns.items()),
        )
        .sortWithinPartitions("_place", *asc_nulls_last(list(columns)))
        .select((F.col("_first") + row_index_in_partition()).alias(name), *columns)
    )


def _bundle_by_key(
    sides: Mapping[str, DataFrame], key: str, num_tasks: int
) -> DataFrame:
    """Range-partition by key and return one row per key, in ascending order, with an array of rows per named side.

    Avoids ``collect_list``, which would sort and serialise each partition twice. Each task holds its
    entire partition in memory, so there must be no hot keys. The arrays are sorted, which leaves the
    exploded rows nearly in order.
    """
    union_df, slot_mappings = _union_sides(list(sides.values()), key)
    array_fields = [
        StructField(array_col, ArrayType(side.drop(key).schema))
        for array_col, side in sides.items()
    ]
    schema = StructType([union_df.schema[key], *array_fields]).toNullable()

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        table = pa.Table.from_batches(buffered_batches)
        keys = pc.unique(table[key]).sort()
        table = table.append_column("_place", pc.index_in(table[key], keys))
        output_columns = [keys]
        for index, column_to_slot in enumerate(slot_mappings):
            side = table.select(["_place", *column_to_slot.values()]).filter(
                pc.equal(table["_side"], index)
            )
            side = side.sort_by(
                [
                    (field.name, "ascending")
                    for field in side.schema
                    if not pa.types.is_nested(field.type)
                ]
            )
            key_indices, *field_arrays = (
                column.combine_chunks() for column in side.columns
            )
            struct_type = pa.struct(
                zip(column_to_slot, (array.type for array in field_arrays))
            )
            entries = pa.Array.from_buffers(
                struct_type, len(side), [None], children=field_arrays
            )
            offsets = np.searchsorted(key_indices.to_numpy(), np.arange(len(keys) + 1))
            output_columns.append(
                pa.ListArray.from_arrays(offsets.astype("int32"), entries)
            )
        yield from pa.table(output_columns, schema.names).to_batches(_BUNDLES_PER_BATCH)

    return union_df.repartitionByRange(num_tasks, key).mapInArrow(
        bundle_partition, schema
    )


def _union_sides(
    sides: Sequence[DataFrame], key: str
) -> tuple[DataFrame, list[dict[str, str]]]:
    """Return the union of all sides, tagged with a ``_side`` index, and each side's column-to-slot mapping.

    Slots are generic columns that the sides share by data type. Structs would be wider and much slower
    to convert to Arrow.
    """
    slot_names, slot_mappings, tagged_dfs = {}, [], []
    for index, side in enumerate(sides):
        type_counts, column_to_slot = Counter(), {}
        for column, data_type in side.drop(key).dtypes:
            type_counts[data_type] += 1
            column_to_slot[column] = slot_names.setdefault(
                (data_type, type_counts[data_type]), f"_slot{len(slot_names)}"
            )
        slot_columns = (
            side[column].alias(slot) for column, slot in column_to_slot.items()
        )
        tagged_dfs.append(side.select(key, F.lit(index).alias("_side"), *slot_columns))
        slot_mappings.append(column_to_slot)
    return union_all(tagged_dfs), slot_mappings


def _count_combinations(array_cols: Sequence[str]) -> Column:
    """Return the number of rows a key's arrays explode to, as a double to avoid overflow."""
    return F.expr(
        " * ".join(f"greatest(size({array_col}), 1D)" for array_col in array_cols)
    )


def _full_join_arrays(sides: Mapping[str, DataFrame], join_key: str) -> Column:
    """Full-outer-join two array columns. ``sides`` maps each array's name to a DataFrame with the columns to keep."""
    left, right = sides

    def merge_entries(*entries: Column | None) -> Column:
        fields = (
            (entry, field)
            for entry, side in zip(entries, sides.values())
            for field in side.schema
        )
        values = {
            f.name: F.lit(None).cast(f.dataType) if entry is None else entry[f.name]
            for entry, f in fields
        }
        return F.struct(*(value.alias(column) for column, value in values.items()))

    def join_matches(entry: Column) -> Column:
        return F.transform(
            F.filter(right, lambda other: other[join_key] == entry[join_key]),
            lambda other: merge_entries(entry, other),
        )

    def anti_join(array_col: str, other_col: str) -> Column:
        return F.filter(
            array_col,
            lambda entry: ~F.exists(
                other_col,
                lambda other: (other[join_key] == entry[join_key]).eqNullSafe(True),
            ),
        )

    return F.concat(
        F.flatten(F.transform(left, join_matches)),
        F.transform(anti_join(left, right), lambda entry: merge_entries(entry, None)),
        F.transform(anti_join(right, left), lambda entry: merge_entries(None, entry)),
    )


def _join_via_salting(
    sides: Sequence[DataFrame], key: str, columns: Mapping[str, Column], name: str
) -> DataFrame:
    """Compute the numbered join with salting, which supports keys of any size.

    A running total of per-key row counts gives each key's row number offset. Only hot keys, whose rows
    are produced by multiple tasks, need a distributed sort.
    """
    spark = sides[0].sparkSession
    join_sizes, totals = add_running_totals(
        compute_join_sizes(sides, [key]), [key], _start=F.col("joined_rows")
    )
    salt_plan = plan_hot_key_salts(join_sizes, [key], totals["_start"])
    sides = [*sides, join_sizes.select(key, "_start")]
    sort_order = asc_nulls_last(list(columns))

    def project_columns(df: DataFrame) -> DataFrame:
        return df.select(
            key, "_start", *(value.alias(column) for column, value in columns.items())
        )

    def add_global_row_number(df: DataFrame) -> DataFrame:
        return df.select(
            (F.col("_start") + F.col("_place_in_key")).alias(name), *columns
        )

    left_df, *right_dfs, offsets_df = (
        sides
        if salt_plan is None
        else (side.join(salt_plan, key, "left_anti") for side in sides)
    )
    num_tasks = max(get_shuffle_partitions(spark), totals["_start"] // _ROWS_PER_TASK)
    non_hot_df = project_columns(
        salted_join(
            [left_df.repartition(num_tasks, key), offsets_df, *right_dfs], [key], None
        )
    )
    # _start is redundant with the key, but a leading numeric column makes the sort much cheaper.
    row_number = F.row_number().over(
        Window.partitionBy("_start", key).orderBy(*sort_order)
    )
    result = add_global_row_number(non_hot_df.withColumn("_place_in_key", row_number))
    if salt_plan is None:
        return result

    hot_df = project_columns(
        salted_join(
            [side.join(salt_plan, key, "left_semi") for side in sides], [key], salt_plan
        )
    )
    return result.unionByName(
        add_global_row_number(
            add_group_row_numbers(hot_df, ["_start"], sort_order, "_place_in_key")
        )
    )
