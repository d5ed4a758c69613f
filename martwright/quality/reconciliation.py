"""Consistency checks across the tables and files delivered by the departments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.frames import create_literal_df, union_all
from martwright.functions.campaigns import extract_campaign_id
from martwright.functions.dates import parse_day
from martwright.functions.naming import INDEX_COLUMN, SOURCE_FILE, table_name_of
from martwright.functions.numbers import parse_arrival_days, parse_price, parse_quantity
from martwright.functions.text import row_signature_sql
from martwright.operators.joins import count_keys, repartition_by_keys
from martwright.sources.staged import read_staged

# Maps each parent table to its key column and the child tables that have a foreign key of the same name.
_PARENT_TABLES = {
    "order_data": (
        "order_id",
        [
            "line_item_data_prices",
            "line_item_data_products",
            "order_delays",
            "order_with_merchant_data",
            "transactional_campaign_data",
        ],
    ),
    "user_data": ("user_id", ["order_data"]),
    "product_list": ("product_id", ["line_item_data_products"]),
    "merchant_data": ("merchant_id", ["order_with_merchant_data"]),
    "staff_data": ("staff_id", ["order_with_merchant_data"]),
    "campaign_data": ("campaign_id", ["transactional_campaign_data"]),
}
_MULTI_FILE_TABLES = (
    "order_data",
    "line_item_data_prices",
    "line_item_data_products",
    "order_with_merchant_data",
)

_COLUMN_PARSERS = {
    "transaction_date": parse_day,
    "estimated_arrival": parse_arrival_days,
    "price": parse_price,
    "quantity": parse_quantity,
}

# Business key columns of the tables that should have one row per key.
_ROW_KEYS = {
    "order_data": ["order_id"],
    "line_item_data_prices": ["order_id", "line_no"],
    "line_item_data_products": ["order_id", "line_no"],
    "order_delays": ["order_id"],
    "order_with_merchant_data": ["order_id"],
    "transactional_campaign_data": ["order_id"],
}


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Count orphaned foreign keys, whose rows are dropped from the fact table or lose their dimension keys.

    Keys are aggregated rather than joined, so duplicates and key skew add no extra cost.
    """
    check_schema = "table_name string, column_name string, parent_table string"
    checks, count_dfs = [], []
    for parent, (key_column, children) in _PARENT_TABLES.items():
        parent_df = read_staged(spark, source, parent)
        if parent == "campaign_data":
            parent_df = parent_df.withColumn(
                key_column, extract_campaign_id("campaign_record")
            )
        key_counts = count_keys(
            [parent_df, *(read_staged(spark, source, child) for child in children)],
            [key_column],
        )
        stack_args = ", ".join(
            f"'{child}', side_rows[{index}]" for index, child in enumerate(children, 1)
        )
        checks += [(child, key_column, parent) for child in children]
        count_dfs.append(
            key_counts.selectExpr(
                f"stack({len(children)}, {stack_args}) as (table_name, uses)",
                f"'{key_column}' as column_name",
                f"'{parent}' as parent_table",
                f"{key_column} is null as is_null",
                f"{key_column} is not null and side_rows[0] = 0 as is_orphan",
            )
        )
    return (
        union_all([*count_dfs, create_literal_df(spark, checks, check_schema)])
        .groupBy("table_name", "column_name", "parent_table")
        .agg(
            F.expr("coalesce(sum(uses), 0) as row_count"),
            F.expr("sum(if(is_null, uses, 0)) as null_rows"),
            F.expr("sum(if(is_orphan, uses, 0)) as orphan_rows"),
            F.expr("count_if(is_orphan and uses > 0) as orphan_ids"),
        )
    )


def lineage_row_balance(spark: SparkSession, source: str) -> DataFrame:
    """Break down row counts by source file, exposing the re-sent rows that merging does not deduplicate.

    Each row is classified as an exact duplicate, a duplicate with a different row index, a re-sent
    row already present in a fragment whose name sorts earlier, or a new row.
    """

    def read_row_signatures(table_name: str) -> DataFrame:
        df = read_staged(spark, source, table_name)
        signature_sql = row_signature_sql(
            [
                column
                for column in df.columns
                if column not in (INDEX_COLUMN, SOURCE_FILE)
            ]
        )
        return df.selectExpr(
            f"'{table_name}' as table_name",
            f"{signature_sql} as content",
            SOURCE_FILE,
            INDEX_COLUMN,
        )

    # The window runs after aggregation, so each signature has at most one row per file. The hash speeds up its sort.
    signature_window = Window.partitionBy(
        F.xxhash64("content"), "content", "table_name"
    )
    signature_counts = (
        repartition_by_keys(
            union_all(map(read_row_signatures, _MULTI_FILE_TABLES)), ["content"]
        )
        .groupBy("table_name", "content", SOURCE_FILE, INDEX_COLUMN)
        .agg(F.expr("count(*) as copies"))
        .groupBy("table_name", "content", SOURCE_FILE)
        .agg(F.expr("sum(copies) as copies"), F.expr("count(*) as indexes"))
        .withColumn("piece_name", table_name_of(SOURCE_FILE))
        .withColumn("first_piece", F.min("piece_name").over(signature_window))
    )
    return signature_counts.groupBy("table_name", SOURCE_FILE, "piece_name").agg(
        F.expr("sum(copies) as raw_rows"),
        F.expr("sum(copies - indexes) as exact_repeats"),
        F.expr("sum(indexes - 1) as index_repeats"),
        F.expr("count_if(piece_name > first_piece) as resent_rows"),
        F.expr("count_if(piece_name = first_piece) as new_rows"),
    )


def conflicting_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Count, per column, the orders and order lines that were redelivered with a conflicting value.

    These are the keys for which the analyses must pick one value. Dates, arrival estimates, prices
    and quantities are compared after parsing, and null or unparseable values never conflict. Keys
    whose raw strings differ without a conflict are counted as ``respelled_keys``.
    """

    def classify_conflicts(table_name: str, key_columns: list[str]) -> DataFrame:
        df = (
            read_staged(spark, source, table_name)
            .drop(INDEX_COLUMN, SOURCE_FILE)
            .dropna(subset=key_columns)
        )
        value_columns = [column for column in df.columns if column not in key_columns]
        parsed_df = df.withColumns(
            {
                f"read_{column}": _COLUMN_PARSERS.get(column, F.col)(column)
                for column in value_columns
            }
        )
        status_template = "case when min(read_{0}) < max(read_{0}) then 'conflict' when min({0}) < max({0}) then 'spelling' end"
        status_df = parsed_df.groupBy(key_columns).agg(
            *(
                F.expr(status_template.format(column)).alias(column)
                for column in value_columns
            )
        )
        return status_df.unpivot(
            [], value_columns, "column_name", "verdict"
        ).withColumn("table_name", F.lit(table_name))

    return (
        union_all(
            classify_conflicts(table_name, key_columns)
            for table_name, key_columns in _ROW_KEYS.items()
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("count(*) as key_count"),
            F.expr("count_if(verdict = 'conflict') as conflicting_keys"),
            F.expr("count_if(verdict = 'spelling') as respelled_keys"),
        )
    )


def fact_fanout_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find the orders whose revenue ``fact_order`` overstates by joining prices and products on order id alone.

    The overstatement is computed from row counts, without materializing the join fan-out.
    """
    line_item_dfs = [
        read_staged(spark, source, "line_item_data_prices").withColumn(
            "priced", F.lit(True)
        ),
        read_staged(spark, source, "line_item_data_products").withColumn(
            "priced", F.lit(False)
        ),
    ]
    fanout_orders = (
        repartition_by_keys(
            union_all(line_item_dfs).filter("order_id is not null"), ["order_id"]
        )
        .distinct()
        .withColumn(
            "gross", F.zeroifnull(parse_price("price") * parse_quantity("quantity"))
        )
        .groupBy("order_id", "line_no")
        .agg(
            F.expr("count_if(priced) as prices"),
            F.expr("count_if(not priced) as products"),
            F.expr("sum(gross) as gross"),
        )
        .groupBy("order_id")
        .agg(
            F.expr("sum(prices) as price_rows"),
            F.expr("sum(products) as product_rows"),
            F.expr("sum(gross) as line_gross"),
            F.expr(
                "count_if(line_no is not null and least(prices, products) = 0) as unpaired_lines"
            ),
        )
        .filter("price_rows >= 1 and product_rows >= 2")
    )
    known_order_ids = (
        read_staged(spark, source, "order_data").select("order_id").distinct()
    )
    return fanout_orders.join(known_order_ids, "order_id").selectExpr(
        "order_id",
        "price_rows",
        "product_rows",
        "price_rows * product_rows as joined_rows",
        "line_gross",
        "line_gross * (product_rows - 1) as overstated_gross",
        "unpaired_lines",
    )


def campaign_order_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Return the orders whose transaction date or estimated arrival differs between marketing and operations."""

    def read_department_orders(department: str, table_name: str) -> DataFrame:
        return (
            read_staged(spark, source, table_name)
            .groupBy("order_id")
            .agg(
                F.min(parse_day("transaction_date")).alias(f"{department}_date"),
                F.min(parse_arrival_days("estimated_arrival")).alias(
                    f"{department}_days"
                ),
            )
        )

    date_mismatch = "operations_date != marketing_date"
    arrival_mismatch = "operations_days != marketing_days"
    return (
        read_department_orders("operations", "order_data")
        .join(
            read_department_orders("marketing", "transactional_campaign_data"),
            "order_id",
        )
        .filter(f"{date_mismatch} or {arrival_mismatch}")
        .selectExpr(
            "order_id",
            "operations_date",
            "marketing_date",
            "operations_days",
            "marketing_days",
            f"case when {date_mismatch} and {arrival_mismatch} then 'both' when {date_mismatch} then 'date' else 'arrival' end as mismatch",
        )
    )
