"""Tests for cleaning steps and recipes on DataFrames with arbitrary schemas."""

from datetime import date, datetime

from martwright.cleaning import recipes, steps
from martwright.frames import create_literal_df
from tests.support import collect_sorted_rows


def test_operations_recipe_infers_currency_columns_from_values(spark):
    rows = [
        (0, "5", "a", "2pcs"),
        (0, "€5.0", "a", "2pcs"),
        (1, "5", "a", "2pcs"),
        (2, "free", None, None),
    ]
    df = create_literal_df(
        spark,
        rows,
        "`Unnamed: 0` bigint, ` unit.cost ` string, note string, quantity string",
    )
    cleaned_df = recipes.apply_recipe(df, recipes.build_operations_recipe())
    assert cleaned_df.columns == ["unit.cost", "note", "quantity"]
    assert collect_sorted_rows(cleaned_df) == [
        (None, None, None),
        (5.0, "a", 2.0),
        (5.0, "a", 2.0),
    ]


def test_default_recipe(spark):
    rows = [(0, "1/2/2023", "kim", None, None), (1, "1/2/2023", "kim", None, None)]
    schema = "`Unnamed: 0` bigint, `Due Date` string, updated_by string, `a.b` string, amount bigint"
    cleaned_df = recipes.apply_recipe(create_literal_df(spark, rows, schema))
    assert cleaned_df.columns == ["DUE DATE", "UPDATED_BY", "A.B", "AMOUNT"]
    assert collect_sorted_rows(cleaned_df) == [
        (datetime(2023, 1, 2), None, "UNKNOWN", None)
    ]


def test_steps_are_noops_when_target_columns_are_missing(spark):
    df = create_literal_df(spark, [(1,)], "N bigint")
    for recipe in (
        recipes.build_operations_recipe(),
        recipes.STAFF,
        recipes.PRODUCTS,
        recipes.USER_CARDS,
        recipes.CAMPAIGN_OFFERS,
    ):
        assert collect_sorted_rows(recipes.apply_recipe(df, recipe)) == [(1,)]


def test_steps_accept_already_typed_columns(spark):
    schema = "contact_number double, transaction_date timestamp_ntz, `estimated arrival` double"
    df = create_literal_df(
        spark, [(5550102030.0, datetime(2023, 3, 12, 2, 30), 4.0)], schema
    )
    recipe = (
        steps.parse_phone_numbers,
        steps.parse_transaction_dates,
        steps.parse_arrivals,
    )
    assert collect_sorted_rows(recipes.apply_recipe(df, recipe)) == [
        (5550102030, date(2023, 3, 12), 4)
    ]


def test_parse_timestamps_accepts_explicit_columns(spark):
    df = create_literal_df(
        spark, [("2023-01-02", "kim")], "born string, updated_by string"
    )
    assert collect_sorted_rows(steps.parse_timestamps(df, ["born"])) == [
        (datetime(2023, 1, 2), "kim")
    ]


def test_fill_unknown_fills_non_string_columns_only_when_listed(spark):
    df = create_literal_df(spark, [(None, None), (1, 1)], "a bigint, b bigint")
    assert collect_sorted_rows(steps.fill_unknown(df, also=["a"])) == [
        ("1", 1),
        ("UNKNOWN", None),
    ]


def test_correct_countries_replaces_only_exact_matches(spark):
    # The mis-encoded country names are synthetic test data.
    countries = [["Ã\x85land Islands"], ["Viet Nam"], ["viet nam"], ["RÃ©union "]]
    df = create_literal_df(spark, countries, "`home.Country` string")
    assert collect_sorted_rows(steps.correct_countries(df)) == [
        ("RÃ©union ",),
        ("Vietnam",),
        ("viet nam",),
        ("Åland Islands",),
    ]


def test_drop_columns_ignores_missing_columns(spark):
    assert steps.drop_columns(
        create_literal_df(spark, [], "a int, b int"), ["b", "c"]
    ).columns == ["a"]
