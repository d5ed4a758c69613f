"""Convert decoded columns to Arrow arrays: typed values for the feeds, or raw text for staging.

Columns of a single primitive type use vectorized conversion. Only mixed or non-primitive columns are
converted value by value.
"""

import math
import sys
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from numbers import Integral, Real

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Values = Sequence | pa.Array

_MAX_EXACT_DOUBLE_INT = 2**53
_PRIMITIVE_TYPE_SETS = ({str}, {int}, {float}, {int, float}, set())


def texts_and_numbers(values: Values) -> tuple[pa.Array, pa.Array]:
    """Split values into a string array and a double array. Integers beyond double precision appear in both."""
    column = _to_primitive_array(values)
    if not isinstance(column, pa.Array):
        texts, numbers = zip(*map(_text_and_number, column)) if column else ((), ())
        return pa.array(texts, pa.string()), pa.array(numbers, pa.float64())
    if pa.types.is_string(column.type):
        return column, pa.nulls(len(column), pa.float64())
    texts = pa.nulls(len(column), pa.string())
    numbers = column.cast(pa.float64(), safe=False)
    if pa.types.is_integer(column.type):
        exceeds_precision = pc.greater_equal(
            pc.abs(numbers), float(_MAX_EXACT_DOUBLE_INT)
        )
        return pc.if_else(exceeds_precision, column, None).cast(pa.string()), numbers
    return texts, pc.if_else(pc.is_nan(numbers), None, numbers)


def to_text_array(values: Values) -> pa.Array:
    """Convert values to strings, with numbers in positional notation and timestamps truncated to seconds."""
    column = _to_primitive_array(values, mixing_numbers=False)
    if isinstance(column, pa.Array):
        texts = column.cast(pa.string())
        if (
            not pa.types.is_floating(column.type)
            or not pc.any(pc.match_substring_regex(texts, "[a-z]")).as_py()
        ):
            return texts
        column = column.to_pylist()
    return pa.array(list(map(_value_to_text, column)), pa.string())


def format_precise_timestamps(values: Values) -> pa.Array | None:
    """Format timestamps that have fractional seconds or a time zone at full precision.

    All other values become null. Returns None if the column has no such timestamps.
    """
    if isinstance(values, pa.Array):
        values = values.to_pylist() if pa.types.is_timestamp(values.type) else ()
    if not any(
        issubclass(value_type, datetime) for value_type in set(map(type, values))
    ):
        return None
    timestamp_texts = [
        str(value) if isinstance(value, datetime) else None for value in values
    ]
    precise_texts = [
        text if text and text != _value_to_text(value) else None
        for text, value in zip(timestamp_texts, values)
    ]
    return pa.array(precise_texts, pa.string()) if any(precise_texts) else None


def interleave_columns(columns: Sequence[pa.Array], row_count: int) -> pa.Array:
    """Flatten one or more columns of the same type into a single array in row-major order."""
    return pa.concat_arrays(columns).take(
        np.arange(len(columns) * row_count).reshape(len(columns), row_count).T.ravel()
    )


def encodable(text: str) -> str:
    """Replace lone surrogates, which would fail the whole batch when it is serialized for the JVM."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def _to_primitive_array(
    values: Values, mixing_numbers: bool = True
) -> pa.Array | Sequence:
    """Return an Arrow array for a string, integer or float column, and Python values for any other column."""
    if not isinstance(values, pa.Array):
        value_types = set(map(type, values)) - {type(None)}
        if value_types not in _PRIMITIVE_TYPE_SETS or (
            len(value_types) > 1 and not mixing_numbers
        ):
            return values
        try:
            values = pa.array(values)
        except (ValueError, OverflowError):
            return values
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if values.type in (pa.null(), pa.string(), pa.large_string()):
        values.validate(full=True)
        return values.cast(pa.string())
    return (
        values
        if pa.types.is_integer(values.type) or pa.types.is_floating(values.type)
        else values.to_pylist()
    )


def _is_number(value) -> bool:
    return isinstance(value, (Real, Decimal)) and not isinstance(value, bool)


def _text_and_number(value) -> tuple[str | None, float | None]:
    if not _is_number(value):
        return None if value is None else encodable(str(value)), None
    if isinstance(value, Integral) and abs(value) >= _MAX_EXACT_DOUBLE_INT:
        return str(value), float(value) if abs(value) <= sys.float_info.max else None
    return None, None if math.isnan(value) else float(value)


def _value_to_text(value) -> str | None:
    if value is None or (_is_number(value) and value != value):
        return None
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat(" ", "seconds")
    if isinstance(value, float):
        return getattr(value, "spelling", None) or np.format_float_positional(
            value, trim="-"
        )
    return format(value, "f") if isinstance(value, Decimal) else encodable(str(value))
