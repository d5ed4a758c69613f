WITH sales AS (
    SELECT
        coalesce(product_id, 'PRODUCT00000') AS product_id,
        coalesce(merchant_id, 'UNKNOWN') AS merchant_id,
        sum(units)::DOUBLE AS units,
        sum(ledger_lines.amount)::DOUBLE AS gross,
        sum(if(taken, rate * ledger_lines.amount, 0)) AS discount_given
    FROM ledger_lines JOIN ledger_orders USING (order_id)
    GROUP BY 1, 2
), listed AS (
    SELECT
        product_id, coalesce(min(product_name), 'UNKNOWN') AS listed_name,
        coalesce(min(if(product_type = 'toolss', 'tools', product_type)), 'UNKNOWN') AS listed_type
    FROM product_list
    GROUP BY ALL
), costs AS (
    SELECT product_id, max(unit_cost) AS unit_cost FROM product_costs WHERE isfinite(unit_cost) AND unit_cost >= 0
    GROUP BY ALL
)
SELECT
    product_id, merchant_id,
    coalesce(listed_name, 'No Product') AS product_name, coalesce(listed_type, 'No Product') AS product_type,
    units, gross, discount_given, gross - discount_given AS net, units * unit_cost AS "cost", net - "cost" AS profit,
    profit / nullif(net, 0) AS margin
FROM sales LEFT JOIN listed USING (product_id) LEFT JOIN costs USING (product_id)
