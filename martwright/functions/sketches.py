"""Bounded-size sketches for approximate counting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.text import quoted

# 2**14 registers take 16 KB at most and give a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because ``hll_sketch_agg`` supports few types and ignores empty strings.
    """
    identifier = quoted(column)
    return F.expr(
        f"hll_sketch_agg(if({identifier} is null, null, xxhash64({identifier})), {_REGISTER_BITS})"
    )
