"""Parsing of marketing campaign records, which each arrive as a single unsplit line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.numbers import PERCENT_UNIT_PATTERN
from martwright.functions.text import extract_first_match, strip

_CAMPAIGN_ID_PATTERN = "CAMPAIGN[0-9]+"
_DISCOUNT_PATTERN = rf"[0-9]++(?U:\s*+){PERCENT_UNIT_PATTERN}"


def extract_campaign_id(record: Column | str) -> Column:
    """Extract the first campaign ID from a record."""
    return extract_first_match(record, _CAMPAIGN_ID_PATTERN)


def extract_campaign_fields(record: Column | str) -> list[Column]:
    """Extract the ID, name, description and discount text from a record, with null for missing fields.

    Fields are matched by regex because the tab delimiters are often missing. The discount is the
    first percentage in the record, even if it appears inside the quoted description.
    """
    without_index = F.regexp_replace(record, r"\A[0-9]+", "")
    free_text = strip(
        F.regexp_replace(
            F.regexp_replace(without_index, _CAMPAIGN_ID_PATTERN, ""),
            _DISCOUNT_PATTERN,
            "",
        )
    )
    return [
        extract_campaign_id(record).alias("campaign_id"),
        strip(extract_first_match(free_text, r'\A[^"]*')).alias("campaign_name"),
        strip(extract_first_match(free_text, '(?s)"(.*)"', 1)).alias(
            "campaign_description"
        ),
        extract_first_match(without_index, f"(?i){_DISCOUNT_PATTERN}").alias(
            "discount"
        ),
    ]
