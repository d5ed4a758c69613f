"""Date and timestamp parsing, and month arithmetic."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_OPTIONAL_TIME_PATTERN = "(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
_ISO_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}{_OPTIONAL_TIME_PATTERN}\z"
_MONTH_FIRST_PATTERN = (
    rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})({_OPTIONAL_TIME_PATTERN})\z"
)

_LAYOUT_TOKEN_PATTERNS = {
    "YYYY": f"(?<year>{_YEAR_PATTERN})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "DD": "(?<day>[0-9]{2})",
    "D": "(?<day>[0-9]{1,2})",
}
_FRACTIONAL_TIME_PATTERN = r"(?<time>(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?)"


def parse_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` or ``M/D/YYYY``, with an optional ``HH:MM:SS``, as ``timestamp_ntz``.

    Each value is parsed independently, so a column may mix formats. Other formats and invalid dates
    or times return null. The result does not depend on the session time zone.
    """
    reordered = F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2$4")
    iso_text = F.when(
        F.rlike(text, F.lit(_ISO_PATTERN)),
        F.col(text) if isinstance(text, str) else text,
    )
    return iso_text.when(
        F.rlike(text, F.lit(_MONTH_FIRST_PATTERN)), reordered
    ).try_cast("timestamp_ntz")


def parse_layout(text: Column | str, layout: str) -> Column:
    """Parse text in a given layout, such as ``D.M.YYYY`` or ``YYYYMMDD``, as ``timestamp_ntz``, or return null.

    ``M`` and ``D`` match one or two digits. ``HH:MM:SS`` may follow; fractions are truncated to microseconds.
    """
    tokens = re.split(f"({'|'.join(_LAYOUT_TOKEN_PATTERNS)})", layout)
    if sorted(token[0] for token in tokens[1::2]) != ["D", "M", "Y"]:
        raise ValueError(
            f"the layout {layout} must name the year, the month and the day once each"
        )
    pattern = rf"\A{''.join(_LAYOUT_TOKEN_PATTERNS.get(token, re.escape(token)) for token in tokens)}{_FRACTIONAL_TIME_PATTERN}\z"
    iso_text = F.regexp_replace(text, pattern, "${year}-${month}-${day}${time}")
    return F.when(F.rlike(text, F.lit(pattern)), iso_text).try_cast("timestamp_ntz")


def parse_day(text: Column | str) -> Column:
    """Parse text in a format supported by ``parse_time`` as a date, or return null."""
    return parse_time(text).cast("date")


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_diff(start_month: Column | str, end_month: Column | str) -> Column:
    """Return the number of whole months between two month-start dates."""
    return F.months_between(end_month, start_month).cast("int")


def explode_months(start_month: Column | str, end_month: Column | str) -> Column:
    """Generate one row per month from ``start_month`` to ``end_month``, inclusive."""
    return F.explode(F.sequence(start_month, end_month, F.expr("interval 1 month")))


def names_impossible_february(text: Column | str) -> Column:
    """Return whether the text contains February 30 or 31, as ``-02-30`` or ``-02-31``."""
    return F.contains(text, F.lit("-02-30")) | F.contains(text, F.lit("-02-31"))
