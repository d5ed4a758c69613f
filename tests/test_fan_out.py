"""Tests that the numbered join matches standard joins plus a global sort while shuffling its inputs only once."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators.fan_out import numbered_left_join, numbered_left_joins
from martwright.operators.ordering import asc_nulls_last
from tests.support import assert_rows_equal, settings

COLUMNS = "cab"


@pytest.fixture
def sides(spark):
    """Return three join inputs with partially overlapping keys, and duplicate and null values and line numbers."""
    expr_templates = (
        "string(id % 23 + {at}) as key",
        "nullif(id % 4, 0) as {name}",
        "nullif(id % ({at} + 2), 0) as line",
    )
    return [
        spark.range(num_rows).selectExpr(
            *(template.format(at=i, name=name) for template in expr_templates)
        )
        for i, (name, num_rows) in enumerate(zip("abc", (30, 110, 130)))
    ]


def numbered(dfs, **options):
    return numbered_left_join(
        dfs, "key", {name: F.col(name) for name in COLUMNS}, "n", **options
    )


def add_global_row_number(df):
    return df.select(
        F.row_number()
        .over(Window.orderBy(asc_nulls_last(["key", *COLUMNS])))
        .alias("n"),
        *COLUMNS
    )


def test_numbers_rows_within_range_partitions_without_hash_shuffle(
    spark, sides, capsys
):
    a, b, c = (df.drop("line") for df in sides)
    with settings(
        spark,
        {
            "spark.martwright.taskRows": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        actual_df = numbered([a, b, c])
        actual_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    expected_df = add_global_row_number(a.join(b, "key", "left").join(c, "key", "left"))
    assert_rows_equal(actual_df, expected_df)
    assert_rows_equal(
        actual_df.filter("b = 2").select("n").coalesce(1),
        expected_df.filter("b = 2").select("n"),
    )


@pytest.mark.parametrize("hot_key_rows", ["5", "20", "1000"])
def test_paired_inputs_match_full_outer_join(spark, sides, hot_key_rows):
    a, b, c = sides[0].drop("line"), *sides[1:]
    with settings(spark, {"spark.martwright.hotKeyRows": hot_key_rows}):
        actual_df = numbered([a, b, c], paired_by="line")
    assert_rows_equal(
        actual_df,
        add_global_row_number(
            a.join(b.join(c, ["key", "line"], "full"), "key", "left")
        ),
    )


@pytest.mark.parametrize("hot_key_rows", ["5", "1000"])
def test_subsets_of_left_input_are_numbered_independently(spark, sides, hot_key_rows):
    a, b, c = (df.drop("line") for df in sides)
    flagged_df = a.withColumns({"some": F.col("a") > 1, "none": F.lit(False)})
    columns = {name: F.col(name) for name in COLUMNS}
    with settings(spark, {"spark.martwright.hotKeyRows": hot_key_rows}):
        full_df, subset_df, empty_subset_df = numbered_left_joins(
            [flagged_df, b, c], "key", columns, "n", subsets=["some", "none"]
        )
    joined_df = a.join(b, "key", "left").join(c, "key", "left")
    assert_rows_equal(full_df, add_global_row_number(joined_df))
    assert_rows_equal(subset_df, add_global_row_number(joined_df.filter("a > 1")))
    assert empty_subset_df.isEmpty()
