WITH demand AS (
    SELECT
        product_id, order_date, sum(units)::DOUBLE AS sold,
        order_date - lag(order_date, 1, (SELECT min(order_date) - 1 FROM ledger_orders))
            OVER (PARTITION BY product_id ORDER BY order_date) AS waited
    FROM ledger_lines JOIN ledger_orders USING (order_id)
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_id, order_date
    HAVING sum(units) > 0
)
SELECT
    product_id,
    count(*) AS demand_days,
    list_reduce(list(sold ORDER BY order_date), lambda smoothed, seen: 0.9 * smoothed + 0.1 * seen) AS demand_size,
    list_reduce(list(waited::DOUBLE ORDER BY order_date), lambda smoothed,
        seen: 0.9 * smoothed + 0.1 * seen) AS demand_interval,
    demand_size / demand_interval AS daily_forecast
FROM demand
GROUP BY product_id
