WITH quotes AS (
    SELECT currency, as_time(rate_date)::DATE AS quoted, max(dollars_per_unit) AS dollars
    FROM exchange_rates
    WHERE isfinite(dollars_per_unit) AND dollars_per_unit > 0
    GROUP BY ALL
), converted AS (
    SELECT
        order_id, product_type, units,
        ledger_lines.amount * if(symbol = '$', 1, (
            SELECT arg_max(dollars, quoted) FROM quotes WHERE currency = symbol AND quoted <= order_date
        )) AS in_dollars
    FROM ledger_lines JOIN ledger_orders USING (order_id)
), breakdowns AS (
    SELECT
        'product_type' AS breakdown, product_type AS member, count(DISTINCT order_id) AS orders,
        sum(units)::DOUBLE AS units, coalesce(sum(in_dollars), 0) AS gross,
        gross / nullif(sum(sum(in_dollars)) OVER (), 0) AS gross_share,
        rank() OVER (ORDER BY coalesce(sum(in_dollars), 0) DESC) AS gross_rank,
        count(*) - count(in_dollars) AS unconverted
    FROM converted
    GROUP BY product_type
    UNION ALL BY NAME
    SELECT
        'campaign' AS breakdown, campaign_id AS member, count(DISTINCT order_id) AS orders,
        coalesce(sum(in_dollars), 0) AS gross, count(DISTINCT order_id) FILTER (taken) AS availed_orders,
        coalesce(sum(rate * in_dollars) FILTER (taken), 0) AS discount_given, gross - discount_given AS net,
        net / count(DISTINCT order_id) AS average_order_value, count(units) - count(in_dollars) AS unconverted
    FROM ledger_orders LEFT JOIN converted USING (order_id)
    GROUP BY campaign_id
)
SELECT * EXCLUDE (unconverted), unconverted AS unconverted_lines FROM breakdowns
