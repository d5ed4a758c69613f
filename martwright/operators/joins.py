"""Equi-joins that keep tasks balanced when join keys are skewed.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and
it measures input bytes rather than output rows. These joins count key frequencies first. For each hot
key, the side with the most rows is split across several salts and the other sides are replicated to
every salt. The result is always the same as that of a plain join.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from martwright.frames import is_small, create_literal_df, union_all
from martwright.functions.text import quoted
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import spilled

HOT_KEY_ROWS_SETTING = "spark.martwright.hotKeyRows"
TASK_ROWS_SETTING = "spark.martwright.taskRows"

_MIN_HOT_KEY_ROWS = 10_000
_DEFAULT_TASK_ROWS = 400_000
_KEY_BUCKETS = 16_384

# Maximum Bloom filter size in 64-bit words. Each key sets a few bits within a single word.
_BLOOM_FILTER_WORDS = 1 << 19
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 3

# Several salts can hash to the same task, so keep each one well below a task's capacity.
_SALTS_PER_LIMIT = 4

JoinType = Literal["inner", "left", "full"]
LookupType = Literal["inner", "left"]

# Shard keys across 64 sketches so that no single task has to merge all the partial sketches.
_SKETCH_BITS = 6
_COUNTERS_PER_SKETCH = 192
_TOP_KEYS_PER_SKETCH = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: LookupType = "left",
    *,
    keys_like: DataFrame | None = None,
    crowded: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most a few rows per key.

    ``keys_like`` is a cheaper DataFrame with a similar key distribution, such as the source table of
    ``df``. It is scanned for hot keys instead of ``df``, unless they are precomputed in ``crowded``.
    """
    key_source_df = df if keys_like is None else keys_like
    if is_small(lookup_df) or is_small(key_source_df):
        return df.join(lookup_df, list(keys), how)
    crowded = detect_hot_keys(key_source_df, keys) if crowded is None else crowded
    # A proxy DataFrame cannot reveal null keys introduced by earlier outer joins, so always salt those.
    if not crowded and (how == "inner" or key_source_df is df):
        return df.join(lookup_df, list(keys), how)
    plan_rows = ((key_hash, 0, num_salts) for key_hash, num_salts in crowded.items())
    salt_plan = F.broadcast(
        create_literal_df(
            df.sparkSession, plan_rows, "_hash bigint, _dealt bigint, _salts bigint"
        )
    )
    return salted_join([df, lookup_df], keys, salt_plan, how)


def skew_aware_join(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    how: JoinType = "left",
    num_tasks: int | None = None,
) -> DataFrame:
    """Join the first side to each of the others, allowing duplicate keys on any side.

    Hot keys are detected by output row count, so even small sides are counted.
    """
    salt_plan = (
        plan_hot_key_salts(compute_join_sizes(sides, keys, how), keys)
        if len(sides) > 1
        else None
    )
    return salted_join(sides, keys, salt_plan, how, num_tasks)


def bloom_prefilter(
    sides: Sequence[DataFrame], keys_df: DataFrame, key: str
) -> list[DataFrame]:
    """Filter each side to the rows whose key is in ``keys_df``, plus a few false positives, without shuffling it.

    Applies a bounded-size Bloom filter, intended for use before a join. The false positive rate climbs
    beyond roughly ten million keys. The key must have the same data type in every input.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _BLOOM_FILTER_WORDS)
    hash_sql = f"xxhash64({quoted(key)})"
    word_index = F.expr(f"pmod({hash_sql} >> 32, {num_words})")
    bit_mask = F.expr(
        " | ".join(
            f"(1L << int(({hash_sql} >> {6 * i}) & 63))" for i in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = F.broadcast(
        spilled(
            keys_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
        )
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return [side.join(bloom_filter, might_contain, "left_semi") for side in sides]


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], weight: int = 1
) -> DataFrame:
    """Repartition by the keys so that all downstream aggregations within a key reuse one shuffle.

    The partition count comes from ``estimate_task_count``. If any key is hot, ``df`` is returned
    unchanged, and each downstream step does its own partial aggregation and shuffle.
    """
    if is_small(df):
        return df.repartition(*keys)
    spark, (total_rows, max_key_rows) = df.sparkSession, estimate_key_skew(df, keys)
    if max_key_rows > hot_key_rows(spark, total_rows):
        return df
    return df.repartition(estimate_task_count(spark, total_rows, weight), *keys)


def estimate_task_count(spark: SparkSession, num_rows: int, weight: int = 1) -> int:
    """Return a task count that bounds the rows per task, rounded up to a multiple of the core count.

    A wide or expensive row counts as ``weight`` rows. Spark sizes tasks by compressed bytes, which are
    a poor predictor of the memory a sort or aggregation needs.
    """
    cores = spark.sparkContext.defaultParallelism
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return cores * max(math.ceil(num_rows * weight / rows_per_task / cores), 1)


def estimate_key_skew(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and the approximate row count of the most frequent key.

    Keys are counted in a fixed number of hash buckets. The estimate is the largest bucket's excess over the mean.
    """
    bucket_counts = df.groupBy(F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))).count()
    total_rows, max_bucket_rows = bucket_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    return total_rows, max_bucket_rows - total_rows // _KEY_BUCKETS


def hot_key_rows(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the row count above which a key is hot: the configured value, or half the average rows per task."""
    configured = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    return (
        int(configured)
        if configured
        else max(total_rows // get_shuffle_partitions(spark) // 2, _MIN_HOT_KEY_ROWS)
    )


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to the number of salts it needs.

    Scans the key columns once and shuffles only sketches. Finds every hot key with more than 0.03% of
    the rows, and returns at most 4,096 keys. A DataFrame small enough to broadcast is not scanned.
    """
    return detect_hot_keys_batch([(df, keys)])[0]


def detect_hot_keys_batch(
    inputs: Sequence[tuple[DataFrame, Sequence[str]]],
) -> list[dict[int, int]]:
    """Run ``detect_hot_keys`` for multiple ``(df, keys)`` pairs in a single job."""
    hash_dfs = [
        df.select(F.lit(index).alias("search"), F.xxhash64(*keys).alias("hash"))
        for index, (df, keys) in enumerate(inputs)
        if not is_small(df)
    ]
    if not hash_dfs:
        return [{} for _ in inputs]
    top_k = F.expr(
        f"approx_top_k(hash, {_TOP_KEYS_PER_SKETCH}, {_COUNTERS_PER_SKETCH}) as leaders"
    )
    all_sketches = (
        union_all(hash_dfs)
        .groupBy("search", F.shiftrightunsigned("hash", 64 - _SKETCH_BITS))
        .agg(top_k, F.expr("count(*) as row_count"))
        .collect()
    )
    spark = hash_dfs[0].sparkSession

    def compute_salt_counts(sketches: Sequence[Row]) -> dict[int, int]:
        threshold = hot_key_rows(spark, sum(sketch.row_count for sketch in sketches))
        num_tasks = get_shuffle_partitions(spark)
        key_counts = (entry for sketch in sketches for entry in sketch.leaders)
        return {
            key: min(math.ceil(_SALTS_PER_LIMIT * count / threshold), num_tasks)
            for key, count in key_counts
            if count > threshold
        }

    return [
        compute_salt_counts(
            [sketch for sketch in all_sketches if sketch.search == index]
        )
        for index in range(len(inputs))
    ]


def count_keys(sides: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with its row count on each side in the ``side_rows`` array."""
    tagged_df = union_all(
        side.select(*keys, F.expr(f"{index} as _side"))
        for index, side in enumerate(sides)
    )
    counts_sql = ", ".join(f"count_if(_side = {index})" for index in range(len(sides)))
    return tagged_df.groupBy(*keys).agg(F.expr(f"array({counts_sql}) as side_rows"))


def compute_join_sizes(
    sides: Sequence[DataFrame], keys: Sequence[str], how: JoinType = "left"
) -> DataFrame:
    """Return ``count_keys`` with an added ``joined_rows`` column: the join's output row count per key."""
    counts = [f"side_rows[{index}]" for index in range(len(sides))]
    num_required_sides = {"inner": len(sides), "left": 1, "full": 0}[how]
    matched_rows_sql = " * ".join(
        [
            *counts[:num_required_sides],
            *(f"greatest({count}, 1)" for count in counts[num_required_sides:]),
        ]
    )
    null_key_rows_sql = {"inner": "0", "left": counts[0], "full": " + ".join(counts)}[
        how
    ]
    joined_rows = F.expr(
        f"if({_any_null_sql(keys)}, {null_key_rows_sql}, {matched_rows_sql})"
    )
    return count_keys(sides, keys).withColumn("joined_rows", joined_rows)


def plan_hot_key_salts(
    join_sizes: DataFrame, keys: Sequence[str], total_rows: int = 0
) -> DataFrame | None:
    """Return a salting plan for the keys from ``compute_join_sizes`` that would overload a task, or None if none would.

    Each key has the index of the side to split (``_dealt``) and a salt count (``_salts``), which is 0
    if the key produces no output. The plan is capped at one key per shuffle partition to bound the
    broadcast size; any remaining key has fewer rows than an average partition.
    """
    spark = join_sizes.sparkSession
    threshold = hot_key_rows(spark, total_rows)
    num_tasks = get_shuffle_partitions(spark)
    key_load = F.expr("greatest(joined_rows, array_max(side_rows))")
    salt_plan = (
        join_sizes.filter(key_load > threshold)
        .orderBy(key_load.desc())
        .limit(num_tasks)
        .selectExpr(
            *map(quoted, keys),
            "array_position(side_rows, array_max(side_rows)) - 1 as _dealt",
            f"least(ceil({_SALTS_PER_LIMIT} * joined_rows / {threshold}), {num_tasks}) as _salts",
        )
    )
    plan_rows = salt_plan.collect()
    return (
        F.broadcast(create_literal_df(spark, plan_rows, salt_plan.schema))
        if plan_rows
        else None
    )


def salted_join(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    salt_plan: DataFrame | None,
    how: JoinType = "left",
    num_tasks: int | None = None,
) -> DataFrame:
    """Join the sides with one shuffle each, salting the hot keys that ``salt_plan`` lists by value or by ``_hash``.

    If ``num_tasks`` is not set, Spark chooses the partition count.
    """
    if salt_plan is None:
        sides = (
            [side.repartition(num_tasks, *keys) for side in sides]
            if num_tasks
            else sides
        )
        return reduce(lambda acc, side: acc.join(side, list(keys), how), sides)
    salted_sides = [
        _add_salt(side, index, keys, salt_plan) for index, side in enumerate(sides)
    ]
    if all(map(is_small, sides)):
        # Spark sizes tasks by input bytes, so it would join small sides in one task regardless of fan-out.
        num_tasks = get_shuffle_partitions(salt_plan.sparkSession)
    is_original_cols = [f"_original{index}" for index in range(len(sides))]
    joined_df = salted_join(salted_sides, [*keys, "_salt"], None, how, num_tasks)
    # An outer join keeps replicas whose salt got no rows from the split side. Drop them, as they matched another salt.
    return joined_df.filter(" or ".join(is_original_cols)).drop(
        "_salt", *is_original_cols
    )


def _add_salt(
    side: DataFrame, index: int, keys: Sequence[str], salt_plan: DataFrame
) -> DataFrame:
    # Hashing the row with its partition ID spreads even duplicate rows and is deterministic across task retries.
    row_hash_sql = f"xxhash64({', '.join(map(quoted, side.columns))}, _task)"
    salts_sql = f"""
        case when {_any_null_sql(keys)} then array({row_hash_sql})
             when _salts is null then array(0L)
             when _salts = 0 then array()
             when _dealt = {index} then array(pmod({row_hash_sql}, _salts))
             else sequence(0L, _salts - 1) end"""
    return (
        side.withColumns(
            {"_task": F.spark_partition_id(), "_hash": F.xxhash64(*map(quoted, keys))}
        )
        .join(
            salt_plan, "_hash" if "_hash" in salt_plan.columns else list(keys), "left"
        )
        .selectExpr(
            *map(quoted, side.columns),
            f"explode({salts_sql}) as _salt",
            f"coalesce(_dealt = {index}, true) as _original{index}",
        )
    )


def _any_null_sql(keys: Sequence[str]) -> str:
    return " or ".join(f"{quoted(key)} is null" for key in keys)
