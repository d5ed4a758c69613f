"""Cleaning steps. Each takes a table and gives a table, for use with ``DataFrame.transform``.

A step finds its own columns by name and leaves a table that has none of them as it is. Only
``find_money_columns`` runs a job; the others just extend the plan.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.campaigns import extract_campaign_fields
from martwright.functions.dates import parse_layout, parse_time
from martwright.functions.naming import INDEX_COLUMN, INDEX_HEADER
from martwright.functions.numbers import (
    has_currency,
    parse_arrival_days,
    parse_discount,
    parse_phone,
    parse_price,
    parse_quantity,
    format_plain_number,
)
from martwright.functions.text import UNKNOWN, bank_name, quoted

# Country names that arrive with their UTF-8 bytes read as Latin-1, and one variant spelling.
COUNTRY_CORRECTIONS = {
    "RÃ©union": "Réunion",
    "Ã\x85land Islands": "Åland Islands",
    "Saint BarthÃ©lemy": "Saint Barthélemy",
    "CuraÃ§ao": "Curaçao",
    "CÃ´te d'Ivoire": "Côte d'Ivoire",
    "Viet Nam": "Vietnam",
}

# The known misspelling among the product types.
PRODUCT_TYPE_CORRECTIONS = {"toolss": "tools"}

_TIME_TYPES = ("date", "timestamp", "timestamp_ntz")


def uppercase_headers(table: DataFrame) -> DataFrame:
    """Upper-case the column names."""
    return table.toDF(*(name.upper() for name in table.columns))


def trim_headers(table: DataFrame) -> DataFrame:
    """Strip the white space around the column names."""
    return table.toDF(*(name.strip() for name in table.columns))


def drop_columns(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop those of the named columns that exist."""
    return table.drop(*names)


def drop_index(table: DataFrame) -> DataFrame:
    """Drop the exporter's row index."""
    return drop_columns(table, [INDEX_HEADER, INDEX_COLUMN])


def drop_repeats(table: DataFrame) -> DataFrame:
    """Keep one of identical rows, nulls being equal."""
    return table.distinct()


def fill_unknown(table: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """Put ``UNKNOWN`` in place of null text. Other types keep their nulls, unless named in ``also``."""
    return _parse_columns(table, also, lambda text: text).fillna(UNKNOWN)


def find_date_columns(table: DataFrame) -> list[str]:
    """The columns with ``date`` anywhere in their name."""
    return _find_columns_containing(table, "date")


def parse_timestamps(
    table: DataFrame, names: Iterable[str] | None = None, layouts: Sequence[str] = ()
) -> DataFrame:
    """Make timestamps of the named columns, by default of the ``date_columns``.

    Text is read as ISO or month/day/year, or else by the first of the ``layouts`` that fits it.
    """
    names = find_date_columns(table) if names is None else names
    return table.withColumns(
        {name: _to_timestamp(table, name, layouts) for name in names}
    )


def parse_transaction_dates(table: DataFrame) -> DataFrame:
    """Make calendar days of the transaction date columns."""
    names = _find_columns_containing(table, "transaction_date")
    return table.withColumns(
        {name: _to_timestamp(table, name).cast("date") for name in names}
    )


def parse_phone_numbers(table: DataFrame) -> DataFrame:
    """Reduce ``contact_number`` to its digits, as a number."""
    return _parse_columns(table, ["contact_number"], parse_phone)


def parse_quantities(table: DataFrame, name: str = "quantity") -> DataFrame:
    """Make a number of a quantity that comes with its unit."""
    return _parse_columns(table, [name], parse_quantity)


def parse_discounts(table: DataFrame) -> DataFrame:
    """Make a rate of the first discount column."""
    return _parse_columns(
        table, _find_columns_containing(table, "discount")[:1], parse_discount
    )


def parse_arrivals(table: DataFrame) -> DataFrame:
    """Replace the promised arrival by ``estimated_arrival_days``, which is 0 where it cannot be read."""
    for name in ("estimated arrival", "estimated_arrival"):
        if name in table.columns:
            days = F.zeroifnull(parse_arrival_days(cast_to_string(table, name)))
            return table.withColumn("estimated_arrival_days", days).drop(name)
    return table


def find_money_columns(table: DataFrame) -> list[str]:
    """The text columns in which any value shows a currency symbol. This scans the table once."""
    names = [name for name, data_type in table.dtypes if data_type == "string"]
    verdicts = (
        table.agg(*(F.bool_or(has_currency(quoted(name))) for name in names)).first()
        if names
        else ()
    )
    return [name for name, is_money in zip(names, verdicts) if is_money]


def parse_money(table: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Make numbers of the named columns, by default of those that ``find_money_columns`` finds."""
    return _parse_columns(
        table, find_money_columns(table) if names is None else names, parse_price
    )


def correct_countries(table: DataFrame) -> DataFrame:
    """Repair the known bad spellings in the country columns."""
    return _apply_corrections(table, "country", COUNTRY_CORRECTIONS)


def correct_product_types(table: DataFrame) -> DataFrame:
    """Repair the known misspelling in the product type columns."""
    return _apply_corrections(table, "product_type", PRODUCT_TYPE_CORRECTIONS)


def standardise_banks(table: DataFrame) -> DataFrame:
    """Write the names in the first bank column in one way."""
    return _parse_columns(table, _find_columns_containing(table, "bank")[:1], bank_name)


def split_campaign_records(table: DataFrame) -> DataFrame:
    """Split the first column into a campaign's four fields, which replace all columns."""
    return table.select(
        extract_campaign_fields(cast_to_string(table, table.columns[0]))
    )


def cast_to_string(table: DataFrame, name: str) -> Column:
    """A column of any type as text, with whole floats written without a fraction."""
    value = F.col(quoted(name))
    data_type = dict(table.dtypes)[name]
    if data_type in ("double", "float"):
        return format_plain_number(value)
    return value if data_type == "string" else value.cast("string")


def _find_columns_containing(table: DataFrame, word: str) -> list[str]:
    return [name for name in table.columns if word in name.lower()]


def _to_timestamp(table: DataFrame, name: str, layouts: Sequence[str] = ()) -> Column:
    if dict(table.dtypes)[name] in _TIME_TYPES:
        return F.col(quoted(name)).cast("timestamp_ntz")
    text = cast_to_string(table, name)
    return (
        F.coalesce(*(parse_layout(text, layout) for layout in layouts))
        if layouts
        else parse_time(text)
    )


def _parse_columns(
    table: DataFrame, names: Iterable[str], parse: Callable[[Column], Column]
) -> DataFrame:
    parsed = {
        name: parse(cast_to_string(table, name))
        for name in names
        if name in table.columns
    }
    return table.withColumns(parsed) if parsed else table


def _apply_corrections(
    table: DataFrame, word: str, corrections: Mapping[str, str]
) -> DataFrame:
    names = [quoted(name) for name in _find_columns_containing(table, word)]
    return table.replace(corrections, subset=names) if names else table
