"""Registry of all jobs, exported under their command-line names.

A job takes a SparkSession and a source location and returns a DataFrame. Jobs that write tables also
accept an ``output`` location, which defaults to a new directory in scratch space.
"""

from martwright.analytics.baskets import frequent_product_sets, product_pair_affinity
from martwright.analytics.currency import sales_by_currency, sales_in_one_currency
from martwright.analytics.customers import (
    cohort_retention,
    customer_value_scores,
    duplicate_account_clusters,
)
from martwright.analytics.delivery import delay_impact, delay_repeat_purchase
from martwright.analytics.estimates import (
    approx_active_buyers,
    approx_order_value_quantiles,
    approx_top_products,
)
from martwright.analytics.finance import campaign_financials, product_profitability
from martwright.analytics.sales import (
    merchant_rolling_sales,
    merchant_sales_ranking,
    product_abc_classes,
    sales_cube,
    sales_performance,
    sales_trend,
    top_products_per_type,
)
from martwright.cleaning.date_layouts import normalize_date_layouts
from martwright.cleaning.tables import (
    clean_campaign_data,
    clean_campaign_transactions,
    clean_line_prices,
    clean_merchant_data,
    clean_order_data,
    clean_order_merchant,
    clean_product_list,
    clean_staff_data,
    clean_user_credit_card,
    clean_user_data,
    clean_user_job,
)
from martwright.feeds.cleaning import clean_default_feeds, clean_operations_feeds
from martwright.feeds.ingest import ingest_folders_strict, ingest_folders_tolerant
from martwright.incremental.history import order_staff_as_of, user_history
from martwright.incremental.merchants import upsert_dim_merchant
from martwright.incremental.orders import merge_order_deliveries
from martwright.incremental.star import incremental_fact_load, late_line_load
from martwright.models.forecasts import (
    product_demand_smoothing,
    sales_forecast_linear,
    seasonal_sales_forecast,
)
from martwright.models.product_types import infer_product_types
from martwright.models.propensity import delay_risk_model, promo_uptake_model
from martwright.models.recommendations import product_recommendations
from martwright.models.segments import customer_segments
from martwright.plans.presentation import presentation_layer_job
from martwright.plans.side_feeds import consolidate_fragments, side_feed_job
from martwright.quality.drift import feed_schema_drift
from martwright.quality.reconciliation import (
    campaign_order_mismatches,
    conflicting_deliveries,
    fact_fanout_audit,
    lineage_row_balance,
    orphan_references,
)
from martwright.quality.values import (
    detect_currency_columns,
    quarantine_unreadable_values,
)
from martwright.sources.readers import (
    read_csv_files,
    read_excel_files,
    read_html_tables,
    read_json_files,
    read_parquet_files,
    read_pickle_files,
)
from martwright.streaming.landing import stream_landing_ingest
from martwright.streaming.orders import (
    stream_campaign_uptake,
    stream_clean_lines,
    stream_daily_orders,
    stream_delayed_orders,
)
from martwright.streaming.users import stream_user_upsert

__all__ = sorted(name for name, value in vars().items() if callable(value))
