"""Cleaning recipes: the ordered sequence of steps applied to each table.

Step order affects the result. Deduplication runs before values are parsed or corrected, so rows that
only become identical after cleaning are all kept. The operations recipe deduplicates before dropping
the row index, because two identical order lines can be two separate sales.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from martwright.cleaning import steps

Step = Callable[[DataFrame], DataFrame]
Recipe = Sequence[Step]


def build_operations_recipe(money_columns: Sequence[str] | None = None) -> Recipe:
    """Build the recipe for all operations tables. Passing ``money_columns`` avoids a scan to detect them."""
    parse_money = partial(steps.parse_money, names=money_columns)
    return (
        steps.trim_headers,
        parse_money,
        steps.drop_repeats,
        steps.parse_quantities,
        steps.drop_index,
    )


def build_standard_recipe(*table_steps: Step) -> Recipe:
    """Wrap table-specific steps in the common steps used by all departments except operations."""
    return (
        steps.drop_index,
        steps.drop_repeats,
        *table_steps,
        steps.fill_unknown,
        steps.uppercase_headers,
    )


DEFAULT = build_standard_recipe(steps.parse_timestamps)
PRODUCTS = build_standard_recipe(steps.correct_product_types)
USERS = build_standard_recipe(steps.parse_timestamps)
USER_JOBS = build_standard_recipe()
USER_CARDS = build_standard_recipe(steps.standardise_banks)
MERCHANTS = build_standard_recipe(steps.parse_phone_numbers, steps.parse_timestamps)
STAFF = build_standard_recipe(
    steps.parse_phone_numbers, steps.parse_timestamps, steps.correct_countries
)
ORDER_LINKS = build_standard_recipe()
CAMPAIGNS = (
    steps.split_campaign_records,
    *build_standard_recipe(steps.parse_discounts),
)
CAMPAIGN_OFFERS = build_standard_recipe(
    steps.parse_transaction_dates, steps.parse_arrivals
)


def apply_recipe(df: DataFrame, recipe: Recipe = DEFAULT) -> DataFrame:
    """Apply a recipe's steps to a DataFrame in order."""
    return reduce(lambda acc, step: step(acc), recipe, df)
