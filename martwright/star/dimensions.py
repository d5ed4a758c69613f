"""The five dimensions, each holding every cleaned row of an entity with a dense surrogate key.

Keys start at 1 and are ordered by natural ID and then by the remaining columns, so they do not depend
on input order or partitioning. Rows with duplicate natural IDs are kept, each with its own key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.cleaning import tables
from martwright.cleaning.tables import CleanedTable
from martwright.frames import create_literal_df
from martwright.functions.naming import SOURCE_TABLE_COLUMN, SOURCE_FILE
from martwright.operators.joins import skew_aware_join
from martwright.operators.ordering import add_row_numbers

STAR_SCHEMA = "dw"

# Surrogate key and labels of the default members used for unmatched fact rows.
NO_MATCH_KEY = -1
NO_PRODUCT_ID = "PRODUCT00000"
NO_PRODUCT = "No Product"
NO_CAMPAIGN_ID = "CAMPAIGN00000"
NO_CAMPAIGN = "No Campaign"


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension definition: the entity, its cleaned input tables and the attributes selected from them."""

    entity: str
    inputs: Sequence[CleanedTable]
    attributes: Sequence[str]
    no_match: Sequence[object] = ()

    @property
    def name(self) -> str:
        return f"{STAR_SCHEMA}.{self.table_name}"

    @property
    def table_name(self) -> str:
        return f"dim_{self.entity.lower()}"

    @property
    def key(self) -> str:
        return f"{self.entity}_REFERENCE_NUMBER"

    @property
    def natural_id(self) -> str:
        return f"{self.entity}_ID"

    def build(self, *input_dfs: DataFrame) -> DataFrame:
        """Build the dimension from its cleaned inputs, adding the default member if one is defined."""
        dimension_df = self.numbered(input_dfs)
        if not self.no_match:
            return dimension_df
        return dimension_df.union(
            create_literal_df(
                dimension_df.sparkSession,
                [(NO_MATCH_KEY, *self.no_match)],
                dimension_df.schema,
            )
        )

    def numbered(self, input_dfs: Sequence[DataFrame], first_key: int = 1) -> DataFrame:
        """Left-join the remaining inputs to the first and assign surrogate keys starting at ``first_key``."""
        joined_df = skew_aware_join(
            [df.drop(SOURCE_FILE.upper(), SOURCE_TABLE_COLUMN) for df in input_dfs],
            [self.natural_id],
        )
        prefix = f"{self.entity}_"
        attribute_exprs = (
            f"{name} as {prefix}{name.removeprefix(prefix)}" for name in self.attributes
        )
        return add_row_numbers(
            joined_df.selectExpr(self.natural_id, *attribute_exprs), self.key, first_key
        )


_CONTACT_COLUMNS = [
    "STREET",
    "CITY",
    "STATE",
    "COUNTRY",
    "CONTACT_NUMBER",
    "CREATION_DATE",
]

USER = Dimension(
    "USER",
    [tables.USERS, tables.USER_JOBS, tables.USER_CARDS],
    [
        "CREATION_DATE",
        "NAME",
        "STREET",
        "STATE",
        "CITY",
        "COUNTRY",
        "BIRTHDATE",
        "GENDER",
        "DEVICE_ADDRESS",
        "USER_TYPE",
        "JOB_TITLE",
        "JOB_LEVEL",
        "CREDIT_CARD_NUMBER",
        "ISSUING_BANK",
    ],
)
PRODUCT = Dimension(
    "PRODUCT",
    [tables.PRODUCTS],
    ["PRODUCT_NAME", "PRODUCT_TYPE"],
    (NO_PRODUCT_ID, NO_PRODUCT, NO_PRODUCT),
)
CAMPAIGN = Dimension(
    "CAMPAIGN",
    [tables.CAMPAIGNS],
    ["CAMPAIGN_NAME", "CAMPAIGN_DESCRIPTION", "DISCOUNT"],
    (NO_CAMPAIGN_ID, NO_CAMPAIGN, NO_CAMPAIGN, 0.0),
)
STAFF = Dimension("STAFF", [tables.STAFF], ["NAME", "JOB_LEVEL", *_CONTACT_COLUMNS])
MERCHANT = Dimension("MERCHANT", [tables.MERCHANTS], ["NAME", *_CONTACT_COLUMNS])

DIMENSIONS = (USER, PRODUCT, CAMPAIGN, STAFF, MERCHANT)
