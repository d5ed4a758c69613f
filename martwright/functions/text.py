"""String column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"

# The lookbehind keeps matching linear-time on strings with long runs of inner whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_UNSPACED_BANK_PATTERN = r"([\p{L}\p{N}_])((?i:bank))"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` would leave tabs."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def extract_first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract the first regex match, or null if there is no match or it is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with ``UNKNOWN``."""
    return F.coalesce(text, F.lit(UNKNOWN))


def bank_name(text: Column | str) -> Column:
    """Normalize a bank name to uppercase, with "bank" as a separate word: ``NORTH BANK``."""
    return F.upper(F.regexp_replace(text, _UNSPACED_BANK_PATTERN, "$1 $2"))


def row_signature_sql(names: Sequence[str]) -> str:
    """Build SQL for a string key that is equal for two rows exactly when all given columns are, including nulls.

    Each value is length-prefixed, so different rows cannot collide. This lets tables with different
    schemas share one aggregation.
    """
    string_exprs = (f"cast({quoted(name)} as string)" for name in names)
    parts = (
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in string_exprs
    )
    return f"concat({', '.join(parts)})"
