"""Incremental upserts of new deliveries into the current orders table, without a full reload."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from martwright.frames import create_literal_df
from martwright.functions.naming import INDEX_COLUMN, SOURCE_FILE, table_name_of
from martwright.sources.staged import read_staged
from martwright.storage.keyed_table import KeyedTable
from martwright.storage.warehouse import Warehouse

CURRENT_ORDERS_TABLE = "current.orders"
APPLIED_PIECES_TABLE = "current.applied_order_pieces"

_VALUE_COLUMNS = ["user_id", "estimated_arrival", "transaction_date"]
_ORDER_SCHEMA = """
    order_id string, user_id string, estimated_arrival string, transaction_date string, unnamed_0 bigint,
    pieces array<string>
"""
_APPLIED_PIECES_SCHEMA = "piece string, files array<string>"
_BATCH_GROWTH_FACTOR = 4
_MAX_BATCH_PIECES = 4096


def get_current_orders_table(warehouse: Warehouse) -> KeyedTable:
    """Return the keyed table that holds the latest record for each order."""
    return KeyedTable(warehouse, CURRENT_ORDERS_TABLE, _ORDER_SCHEMA, _fold)


def merge_order_deliveries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert unapplied order files in name order and return the current orders table.

    A piece is the set of files that map to one table name; the piece that sorts last takes precedence.
    Orders and the list of applied files are published atomically, so an interrupted job resumes at the
    first unapplied file. A late-arriving file for an applied piece is merged as if it had arrived on time.
    """
    warehouse = Warehouse(spark, output)
    staged_df = read_staged(spark, source, "order_data")
    orders_table = get_current_orders_table(warehouse)
    warehouse.declare(APPLIED_PIECES_TABLE, _APPLIED_PIECES_SCHEMA)
    for batch in _iter_pending_batches(staged_df, warehouse):
        applied_table = warehouse.write(
            APPLIED_PIECES_TABLE,
            create_literal_df(spark, batch, _APPLIED_PIECES_SCHEMA),
        )
        orders_table.upsert(
            _select_incoming_rows(staged_df, batch), warehouse.appended(applied_table)
        )
    lineage_exprs = (
        "array_min(pieces) as first_piece",
        "array_max(pieces) as last_piece",
        "bigint(size(pieces)) as pieces",
    )
    return orders_table.read().selectExpr("order_id", *_VALUE_COLUMNS, *lineage_exprs)


def _iter_pending_batches(
    rows: DataFrame, warehouse: Warehouse
) -> Iterator[Sequence[Row]]:
    """Yield unapplied files in ascending piece order, in batches of 1, 4, 16, ... pieces.

    A daily load of one piece takes one batch. A backlog of thousands takes only a few more, each large
    enough to saturate a cluster, and gives the same result as applying the pieces one at a time.
    """
    files_df = rows.select(SOURCE_FILE).distinct()
    batch_size, has_more = 1, True
    while has_more:
        applied_df = warehouse.read(APPLIED_PIECES_TABLE).select(
            F.explode("files").alias(SOURCE_FILE)
        )
        files_by_piece = files_df.join(applied_df, SOURCE_FILE, "left_anti").groupBy(
            table_name_of(SOURCE_FILE).alias("piece")
        )
        pending = (
            files_by_piece.agg(F.collect_list(SOURCE_FILE).alias("files"))
            .orderBy("piece")
            .take(_MAX_BATCH_PIECES)
        )
        has_more = len(pending) == _MAX_BATCH_PIECES
        while pending:
            yield pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * _BATCH_GROWTH_FACTOR


def _select_incoming_rows(rows: DataFrame, batch: Sequence[Row]) -> DataFrame:
    """Select the rows from a batch's files and conform them to the target table's schema."""
    batch_df = rows.filter(
        F.col(SOURCE_FILE).isin([file for piece in batch for file in piece.files])
    )
    piece_names = F.array(table_name_of(SOURCE_FILE))
    return (
        batch_df.filter("order_id is not null")
        .withColumn("pieces", piece_names)
        .drop(SOURCE_FILE)
    )


def _fold(rows: DataFrame) -> DataFrame:
    """Deduplicate by order ID, keeping the latest values and the names of all pieces that contain the order."""
    return (
        rows.groupBy("order_id")
        .agg(
            F.max(F.struct(F.array_max("pieces"), INDEX_COLUMN, *_VALUE_COLUMNS)).alias(
                "winner"
            ),
            F.expr("array_distinct(flatten(collect_set(pieces))) as pieces"),
        )
        .select(
            "order_id",
            *(f"winner.{name}" for name in (*_VALUE_COLUMNS, INDEX_COLUMN)),
            "pieces",
        )
    )
