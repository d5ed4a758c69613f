"""Tests that the skew-aware operators match their naive equivalents and balance rows across partitions."""

import random
from collections import Counter
from functools import reduce
from itertools import combinations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.frames import create_literal_df, union_all
from martwright.operators import ordering
from martwright.operators.as_of import as_of_join
from martwright.operators.components import connected_components
from martwright.operators.fan_out import numbered_left_join
from martwright.operators.itemsets import Baskets
from martwright.operators.joins import repartition_by_keys, lookup_join, skew_aware_join
from tests.support import assert_rows_equal, collect_sorted_rows, settings

pytestmark = pytest.mark.usefixtures("as_if_huge")


def keyed(spark, value_column: str, rows_per_key: dict) -> DataFrame:
    """Create a DataFrame with the given number of rows per key, including duplicates and null values."""
    rows = [
        (key, None if i % 5 == 0 else i % 4)
        for key, count in rows_per_key.items()
        for i in range(count)
    ]
    return create_literal_df(spark, rows, f"key string, {value_column} bigint")


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def many_tasks(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_skew_aware_join_matches_standard_join(spark, many_tasks, how):
    dfs = [
        keyed(
            spark,
            "a",
            {"left": 30, "right": 1, "both": 9, "lonely": 20, "calm": 1, None: 25},
        ),
        keyed(
            spark,
            "b",
            {"left": 2, "right": 30, "both": 8, "stray": 40, "calm": 1, None: 12},
        ),
        keyed(spark, "c", {"right": 2, "both": 3, "stray": 15, "calm": 2}),
    ]
    assert_rows_equal(
        skew_aware_join(dfs, ["key"], how),
        reduce(lambda a, b: a.join(b, "key", how), dfs),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(spark, how):
    df = keyed(spark, "a", {"hot": 60, "unlisted": 30, "calm": 2, None: 30})
    lookup_df = keyed(spark, "b", {"hot": 1, "calm": 1, "unused": 1, None: 1})
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_joins_distribute_hot_key_across_partitions(spark, many_tasks, hot_key):
    df = spark.range(3000).selectExpr(f"if(id < 2400, {hot_key}, id) as key", "id")
    lookup_df = spark.range(3000).selectExpr("id as key")
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.8
    assert largest_task_share(lookup_join(df, lookup_df, ["key"])) < 0.2
    assert largest_task_share(skew_aware_join([df, lookup_df], ["key"])) < 0.2


def test_lookup_join_distributes_null_keys_missing_from_keys_like(spark, many_tasks):
    df = spark.range(3000).selectExpr("if(id < 2400, null, id) as key", "id")
    lookup_df = spark.range(3000).selectExpr("id as key", "-id as value")
    result_df = lookup_join(df, lookup_df, ["key"], keys_like=lookup_df)
    assert largest_task_share(result_df) < 0.2
    assert_rows_equal(result_df, df.join(lookup_df, "key", "left"))


def test_repartition_colocates_keys_unless_skewed(spark):
    uniform_df = spark.range(600, numPartitions=6).selectExpr("id % 300 as key")
    assert (
        repartition_by_keys(uniform_df, ["key"])
        .select("key", F.spark_partition_id())
        .distinct()
        .count()
        == 300
    )
    assert (
        largest_task_share(
            repartition_by_keys(uniform_df.selectExpr("least(key, 9) as key"), ["key"])
        )
        < 0.2
    )


def test_range_partitioning_distributes_duplicate_rows(spark, many_tasks):
    duplicates_df = spark.range(2400, numPartitions=12).selectExpr("'same' as key")
    numbered_df = ordering.add_row_numbers(duplicates_df, "n")
    assert largest_task_share(numbered_df) < 0.2
    assert collect_sorted_rows(numbered_df) == [(n, "same") for n in range(1, 2401)]


def test_rows_are_numbered_by_code_point_with_nulls_last(spark):
    ids = ["U10", "U2", "u1", "～", "😀", None]
    numbered_df = ordering.add_row_numbers(
        create_literal_df(spark, ([value] for value in reversed(ids)), "id string"),
        "n",
        first=5,
    )
    assert collect_sorted_rows(numbered_df) == list(enumerate(ids, 5))


@pytest.mark.parametrize("hot_key_rows", ["5", "1000000"])
def test_numbered_join_matches_global_sort(spark, hot_key_rows):
    dfs = [
        keyed(spark, "a", {"k1": 1, "k2": 3, "k3": 1, "k4": 12, "k5": 2, "k6": 2}),
        keyed(spark, "b", {"k0": 30, "k2": 9, "k3": 2, "k5": 7, "k6": 4}),
    ]
    with settings(spark, {"spark.martwright.hotKeyRows": hot_key_rows}):
        result_df = numbered_left_join(
            dfs, "key", {"B": F.col("b"), "K": F.col("key"), "A": F.col("a")}, "n"
        )
    row_number = F.row_number().over(
        Window.orderBy(ordering.asc_nulls_last(["key", "b", "a"]))
    )
    assert_rows_equal(
        result_df,
        dfs[0].join(dfs[1], "key", "left").select(row_number, "b", "key", "a"),
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_rank_descending_matches_window_rank(spark, group):
    df = keyed(spark, "value", {"large": 60, "small": 3}).dropna()
    rank = F.rank().over(Window.partitionBy(group).orderBy(F.desc("value")))
    result_df = ordering.rank_descending(df, "value", "rank", group)
    assert_rows_equal(
        result_df.select("key", "value", "rank"), df.withColumn("rank", rank)
    )


def test_exact_quantiles_with_ties(spark):
    df = create_literal_df(
        spark, ([value] for value in [1] * 6 + [2, 3, 4, 5, 6]), "value int"
    )
    assert ordering.compute_exact_quantiles(df, F.col("value"), 5) == [1, 1, 2, 4]


def test_as_of_join_matches_brute_force(spark):
    choice = random.Random(1).choice
    keys = ["hot", "hot", "cold", "other", None]
    times = [None, *range(30)]
    rows = [(i, choice(keys), choice(times)) for i in range(200)]
    versions = [
        (choice(keys[:3] + [None]), choice(times), choice("abc")) for _ in range(25)
    ]

    def get_version_as_of(key, time):
        candidates = [
            v[1:]
            for v in versions
            if None not in (key, time, v[1]) and v[0] == key and v[1] <= time
        ]
        return max(candidates, default=(None, None))

    history_df = create_literal_df(
        spark, versions, "key string, since int, value string"
    )
    result_df = as_of_join(
        create_literal_df(spark, rows, "id int, key string, at int"),
        history_df,
        "key",
        "at",
        "since",
    )
    assert_rows_equal(result_df, [(*row, *get_version_as_of(*row[1:])) for row in rows])


def test_connected_components_of_long_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(100, 164), 64)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((50, leaf) for leaf in range(1, 40)),
        (7, 8),
        (8, 7),
        (99, 99),
    ]
    expected = [(node, 100) for node in range(101, 164)] + [
        (node, 1) for node in [*range(2, 40), 50]
    ]
    assert_rows_equal(
        connected_components(create_literal_df(spark, edges, "a int, b int")), expected
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(3)
    baskets = [sorted(rng.sample("abcdefgh", rng.randint(1, 7))) for _ in range(30)]
    support_counts = Counter(
        itemset
        for items in baskets
        for size in range(2, 8)
        for itemset in combinations(items, size)
    )
    rows = [(str(i), item) for i, items in enumerate(baskets) for item in items * 2] + [
        (None, "a"),
        ("x", None),
    ]
    miner = Baskets(
        create_literal_df(spark, rows, "basket string, item string"), support=5
    )
    result_df = union_all(miner.frequent_sets()).selectExpr(
        "array_join(items, '')", "baskets"
    )
    assert miner.count == 30
    assert_rows_equal(
        result_df,
        [
            ("".join(itemset), count)
            for itemset, count in support_counts.items()
            if count >= 5
        ],
    )


def test_oversized_baskets_count_toward_support_without_pair_explosion(spark):
    # Generating all item pairs for the two oversized baskets would produce 2.5 billion rows.
    items_df = spark.range(50_000).selectExpr("string(id) as item")
    df = items_df.selectExpr(
        "explode(array('giant 1', 'giant 2', if(item = '1', '0', item))) as basket",
        "item",
    )
    with settings(spark, {"spark.martwright.hotKeyRows": "10000"}):
        pairs_df = next(Baskets(df, support=3).frequent_sets())
    assert collect_sorted_rows(pairs_df) == [(["0", "1"], 3)]


def test_many_large_disjoint_baskets_generate_few_candidate_pairs(spark):
    # Generating all item pairs within the 30 large baskets would produce 3.7 million rows.
    items_df = spark.range(30 * 500).selectExpr("id", "string(id) as item")
    df = items_df.selectExpr(
        "explode(array('large ' || (id div 500), 'small ' || (id div 2))) as basket",
        "item",
    )
    with settings(spark, {"spark.martwright.hotKeyRows": "10000"}):
        baskets = Baskets(df, support=2)
        assert (
            baskets.proposed_pairs().count()
            == next(baskets.frequent_sets()).filter("baskets = 2").count()
            == 7500
        )


def test_high_fan_out_join_of_small_inputs_is_distributed(spark):
    dfs = [
        spark.range(300).selectExpr("0 as key", f"id as {name}").coalesce(1)
        for name in "ab"
    ]
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "10m",
            "spark.sql.shuffle.partitions": "8",
        },
    ):
        partition_sizes = (
            skew_aware_join(dfs, ["key"])
            .selectExpr("spark_partition_id() as task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert (
        sum(row["count"] for row in partition_sizes) == 90_000
        and max(row["count"] for row in partition_sizes) < 45_000
    )


def test_partition_count_scales_with_row_count(spark):
    with settings(spark, {"spark.martwright.taskRows": "200"}):
        for row_count in (400, 4000):
            df = repartition_by_keys(spark.range(row_count), ["id"])
            assert largest_task_share(df) * row_count < 300
