"""Quantities and monetary amounts of any magnitude, summed so that 0.1 + 0.2 equals 0.3.

An amount is a struct of its ``value`` and two components: an ``exact`` decimal, and a double-precision
``rest`` for line items that exceed the decimal's precision or scale. Amounts can be sorted, grouped
and compared directly. The SQL builder functions take and return strings.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martwright.functions.numbers import (
    parse_double,
    extract_price_digits,
    extract_quantity_digits,
)

# Ten decimal places, with headroom to sum ten billion maximum-value line items.
_EXACT_DECIMAL_TYPE = "decimal(28,10)"


def with_line_amounts(prices_df: DataFrame) -> DataFrame:
    """Add ``units`` and ``gross`` (price times quantity) to raw price rows. Unparseable values count as 0."""
    digits_df = prices_df.select(
        "*",
        extract_price_digits("price").alias("_price"),
        extract_quantity_digits("quantity").alias("_quantity"),
    )
    decimal_df = digits_df.selectExpr(
        "*",
        f"{_to_exact_decimal('_price', 11, 6)} as _exact_price",
        f"{_to_exact_decimal('_quantity', 6, 4)} as _exact_quantity",
    )
    units = F.col("_exact_quantity")
    gross = F.expr("_exact_price * _exact_quantity")
    with_fallback_df = decimal_df.select(
        "*",
        F.when(
            units.isNull(), _round_to_significant_digits(parse_double("_quantity"))
        ).alias("_units"),
        F.when(
            gross.isNull(),
            _round_to_significant_digits(
                parse_double("_price") * parse_double("_quantity")
            ),
        ).alias("_gross"),
    )
    return with_fallback_df.selectExpr(
        *prices_df.columns,
        f"{_line_amount_sql('_exact_quantity', '_units')} as units",
        f"{_line_amount_sql('_exact_price * _exact_quantity', '_gross')} as gross",
    )


def amount_sql(exact_sql: str, rest_sql: str) -> str:
    """Build SQL for an amount struct from its decimal and double components."""
    return f"named_struct('value', double({exact_sql}) + {rest_sql}, 'exact', {exact_sql}, 'rest', {rest_sql})"


def total(column: str, where: str | None = None) -> str:
    """Build a SQL aggregate that sums an amount column, returning zero if there are no values."""
    filter_clause = f" filter (where {where})" if where else ""
    return amount_sql(
        f"coalesce(sum({column}.exact){filter_clause}, 0)",
        f"coalesce(sum({column}.rest){filter_clause}, 0)",
    )


def total_as_double(column: str, where: str | None = None) -> str:
    """Build SQL for ``total`` as a plain double."""
    return f"{total(column, where)}.value"


def coalesce_zero(column: str) -> str:
    """Build SQL that replaces a null amount with zero."""
    return amount_sql(f"coalesce({column}.exact, 0)", f"coalesce({column}.rest, 0)")


def amount_literal(collected: Row) -> Column:
    """Convert a collected amount to a literal column."""
    return F.expr(
        amount_sql(
            f"cast('{collected.exact:f}' as decimal(38,10))",
            f"double('{collected.rest!r}')",
        )
    )


def _to_exact_decimal(column: str, integer_digits: int, scale: int) -> str:
    """Build SQL that casts a numeric string to decimal, or returns null if it would overflow or need rounding."""
    fits_scale = f"instr({column}, '.') = 0 or length({column}) - instr({column}, '.') <= {scale}"
    return f"if({fits_scale}, try_cast({column} as decimal({integer_digits + scale},{scale})), null)"


def _round_to_significant_digits(number: Column) -> Column:
    """Format a double to 15 significant digits, removing floating-point error from products like 100000 * 0.00004."""
    return F.format_string("%.14e", F.zeroifnull(number))


def _line_amount_sql(exact_sql: str, fallback_sql: str) -> str:
    """Build SQL for an amount from the decimal, or else the fallback string, also cast to decimal if lossless."""
    fallback_decimal = f"try_cast({fallback_sql} as {_EXACT_DECIMAL_TYPE})"
    exact_sql = f"coalesce(cast({exact_sql} as {_EXACT_DECIMAL_TYPE}), if(double({fallback_decimal}) = double({fallback_sql}), {fallback_decimal}, null))"
    return amount_sql(
        f"coalesce({exact_sql}, 0)",
        f"if({exact_sql} is null, double({fallback_sql}), 0)",
    )
