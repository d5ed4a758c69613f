"""Extract feeds with a known schema from their landing files, producing one typed table per feed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.feeds.ingest import Delivery, derive_name_columns
from martwright.functions.cells import get_cell, cell_text
from martwright.functions.naming import SOURCE_FILE


@dataclass(frozen=True)
class FileFeed:
    """A feed of files matching ``<folder>/<name>*.<suffix>``, and the string columns to extract from them."""

    folder: str
    name: str
    suffix: str
    columns: Sequence[str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in [*self.columns, SOURCE_FILE])

    def claims(self) -> Column:
        """Return whether ``file_path`` starts with this feed's path prefix."""
        return F.col("file_path").startswith(f"{self.folder}/{self.name}")

    def read(self, files: DataFrame, *, allow_pickle: bool = False) -> DataFrame:
        """Read the feed's rows as unparsed strings, with their ``source_file``. Columns missing from a file are null.

        Unreadable files are excluded, as are files superseded by a newer file of any format with the
        same table name. Files from other feeds are not decoded.
        """
        is_candidate = F.col("file_path").startswith(
            f"{self.folder}/"
        ) & derive_name_columns()["table_name"].startswith(self.name)
        delivery = Delivery.decode(
            files.filter(is_candidate), allow_pickle=allow_pickle, as_written=True
        )
        tables = delivery.latest_tables().filter(
            self.claims() & F.col("file_path").endswith(f".{self.suffix}")
        )
        cells = delivery.feeds(tables).rows.select(
            *(get_cell(c).alias(c) for c in self.columns), SOURCE_FILE
        )
        return cells.withColumns(
            {name: cell_text(F.col(name)) for name in self.columns}
        )


USER_JOBS = FileFeed(
    "customer_management", "user_job", "csv", ["user_id", "job_title", "job_level"]
)
USER_CARDS = FileFeed(
    "customer_management",
    "user_credit_card",
    "json",
    ["user_id", "credit_card_number", "issuing_bank"],
)
FILE_FEEDS = {feed.name: feed for feed in (USER_JOBS, USER_CARDS)}
