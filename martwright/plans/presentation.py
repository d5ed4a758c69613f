"""Build the analytical views, reconcile them against the order lines, and publish them together."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.delivery import delay_impact
from martwright.analytics.finance import campaign_financials, product_profitability
from martwright.analytics.ledger import Ledger
from martwright.analytics.sales import sales_performance, sales_trend
from martwright.concurrency import run_concurrently, map_concurrently
from martwright.frames import union_all
from martwright.functions.numbers import parse_price, parse_quantity
from martwright.models.forecasts import sales_forecast_linear
from martwright.quality.profile import QUALITY_SCHEMA
from martwright.storage.scratch import spilled
from martwright.storage.warehouse import StoredTable, Warehouse

PRESENTATION_SCHEMA = "presentation"
VIEW_REPORT_TABLE = f"{QUALITY_SCHEMA}.view_balances"

_TOLERANCE = 1e-6
_INPUT_TABLES = (
    "order_data",
    "line_item_data_prices",
    "line_item_data_products",
    "order_delays",
    "product_list",
    "product_costs",
    "order_with_merchant_data",
    "campaign_data",
    "transactional_campaign_data",
)


class UnbalancedViewsError(Exception):
    """Raised when the views cannot be reconciled with their input and are therefore not published."""


@dataclass(frozen=True)
class View:
    """Definition of an analytical view and its reconciliation rules.

    ``gross`` is the SQL expression for a row's gross revenue, and ``omits`` is the SQL predicate
    matching the orders that the view excludes. A view with ``by_order`` set needs only order-level
    gross revenue and takes a shared ledger as its source.
    """

    name: str
    build: Callable[..., DataFrame]
    gross: str | None = "gross"
    omits: str = "false"
    by_order: bool = False


VIEWS = (
    View("sales_performance", sales_performance),
    View("campaign_financials", campaign_financials, by_order=True),
    View("product_profitability", product_profitability),
    View("sales_trend", sales_trend, omits="order_date is null", by_order=True),
    View("sales_forecast_linear", sales_forecast_linear, gross=None),
    View(
        "delay_impact",
        delay_impact,
        "if(role = 'merchant', delayed_gross, 0)",
        omits="delay <= 0",
        by_order=True,
    ),
)


def presentation_layer_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replace the six views in the ``presentation`` schema together and return the stored reconciliation report.

    Each view's stored gross plus its intentionally excluded gross must equal the order line total.
    If reconciliation fails or the input changes during the run, the previous views remain published.
    """
    ledger = Ledger(spark, source)
    warehouse = Warehouse(spark, output)
    input_fingerprint = _fingerprint_inputs(ledger)
    shared_ledger = ledger.shared()

    def write_view(view: View) -> StoredTable:
        view_df = view.build(spark, shared_ledger if view.by_order else source)
        return warehouse.write(f"{PRESENTATION_SCHEMA}.{view.name}", view_df)

    pending_views, control_totals = run_concurrently(
        spark,
        lambda: map_concurrently(spark, write_view, VIEWS),
        lambda: _compute_control_totals(ledger),
    )
    report = warehouse.replace(
        VIEW_REPORT_TABLE,
        _reconcile_views(list(map(warehouse.read, pending_views)), control_totals),
    )
    if _fingerprint_inputs(ledger) != input_fingerprint:
        raise UnbalancedViewsError(
            "the input changed while the views were built; run the job again"
        )
    if failed_views := [
        row.view_name for row in report.filter("not balanced").collect()
    ]:
        raise UnbalancedViewsError(
            f"out of balance: {', '.join(sorted(failed_views))} (see {VIEW_REPORT_TABLE})"
        )
    warehouse.publish(*pending_views)
    return report


def _fingerprint_inputs(ledger: Ledger) -> int | None:
    """Return a hash of the input files' paths, sizes and modification times."""
    file_hash_sql = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) as file"
    file_hashes = union_all(
        ledger.staged(name).selectExpr(file_hash_sql) for name in _INPUT_TABLES
    )
    return file_hashes.distinct().agg(F.bit_xor("file")).first()[0]


def _compute_control_totals(ledger: Ledger) -> DataFrame:
    """Recompute total and excluded gross from the order lines for each view that defines ``gross``."""
    orders = ledger.with_delay(ledger.orders().select("order_id", "order_date"))
    order_lines = ledger.price_rows(orders).withColumn(
        "gross", parse_price("price") * parse_quantity("quantity")
    )
    totals_sql = ", ".join(
        f"""struct('{view.name}' as view_name,
                   coalesce(sum(gross), 0) as control_gross,
                   coalesce(sum(if({view.omits}, gross, 0)), 0) as left_out_gross)"""
        for view in VIEWS
        if view.gross
    )
    return spilled(
        order_lines.selectExpr(f"array({totals_sql}) as sums").selectExpr(
            "inline(sums)"
        )
    )


def _reconcile_views(
    view_dfs: Sequence[DataFrame], control_totals: DataFrame
) -> DataFrame:
    view_totals = union_all(
        view_df.selectExpr(
            f"'{view.name}' as view_name",
            "count(*) as row_count",
            (
                f"coalesce(sum({view.gross}), 0) as view_gross"
                if view.gross
                else "double(null) as view_gross"
            ),
        )
        for view, view_df in zip(VIEWS, view_dfs)
    )
    total_sql = "view_gross + left_out_gross"
    is_balanced_sql = f"{total_sql} = control_gross or abs({total_sql} - control_gross) <= {_TOLERANCE} * control_gross"
    return view_totals.join(control_totals, "view_name", "left").withColumn(
        "balanced", F.expr(is_balanced_sql)
    )
