"""Cell structs, which hold the values of tables whose schemas vary from file to file.

A row of such a table is an array of cells, each a struct of ``name``, ``text`` and ``number``, plus
``time`` after cleaning. At most one value is set, with one exception: an integer that exceeds double
precision also keeps its exact digits in ``text``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.numbers import format_plain_number

# Column types, inferred over an entire table.
TEXT = "text"
NUMBER = "number"
TIME = "time"
MIXED = "mixed"
EMPTY = "empty"


def make_cell(
    name: Column,
    *,
    text: Column | None = None,
    number: Column | None = None,
    time: Column | None = None,
) -> Column:
    """Build a cell struct from the given values, with typed nulls for the remaining fields."""
    field_specs = (
        ("text", text, "string"),
        ("number", number, "double"),
        ("time", time, "timestamp_ntz"),
    )
    fields = (
        (
            F.expr(f"cast(null as {data_type}) as `{field}`")
            if value is None
            else value.alias(field)
        )
        for field, value, data_type in field_specs
    )
    return F.struct(name.alias("name"), *fields)


def make_column(name: Column, kind: Column) -> Column:
    """Build the struct that describes one column of a table's schema."""
    return F.struct(name.alias("name"), kind.alias("kind"))


def get_cell(name: str) -> Column:
    """Look up a cell by name in a row's ``cells`` array, returning null if it is absent."""
    return F.get("cells", (F.array_position("cells.name", name) - 1).cast("int"))


def cell_text(cell: Column) -> Column:
    """Return a cell's text, falling back to its number formatted as a string."""
    return F.coalesce(cell["text"], format_plain_number(cell["number"]))
