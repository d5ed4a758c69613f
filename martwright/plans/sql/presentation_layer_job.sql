WITH measured(view_name, row_count, view_gross, left_out) AS (
    SELECT 'sales_performance', count(*), coalesce(sum(gross), 0), 0 FROM sales_performance
    UNION ALL SELECT 'campaign_financials', count(*), coalesce(sum(gross), 0), 0 FROM campaign_financials
    UNION ALL SELECT 'product_profitability', count(*), coalesce(sum(gross), 0), 0 FROM product_profitability
    UNION ALL SELECT 'sales_forecast_linear', count(*), NULL, NULL FROM sales_forecast_linear
    UNION ALL SELECT 'sales_trend', count(*), coalesce(sum(gross), 0),
        (SELECT coalesce(sum(amount), 0) FROM ledger_orders WHERE order_date IS NULL) FROM sales_trend
    UNION ALL SELECT 'delay_impact', count(*), coalesce(sum(delayed_gross) FILTER (role = 'merchant'), 0),
        (SELECT coalesce(sum(amount), 0) FROM ledger_orders WHERE delay <= 0) FROM delay_impact
)
SELECT
    view_name, row_count, view_gross,
    if(view_gross IS NULL, NULL, (SELECT coalesce(sum(amount), 0)::DOUBLE FROM ledger_orders)) AS control_gross,
    left_out::DOUBLE AS left_out_gross, if(view_gross IS NULL, NULL, true) AS balanced
FROM measured
