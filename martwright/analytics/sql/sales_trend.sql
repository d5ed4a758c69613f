SELECT
    order_month,
    placed AS orders,
    total::DOUBLE AS gross,
    (total - lag(total) OVER in_time)::DOUBLE AS gross_change,
    avg(total) OVER (in_time ROWS 2 PRECEDING) AS moving_mean,
    total::DOUBLE / nullif(lag(total, 12) OVER in_time, 0)::DOUBLE - 1 AS yearly_growth
FROM (
    SELECT order_month, count(order_id) AS placed, coalesce(sum(amount), 0) AS total
    FROM order_months LEFT JOIN ledger_orders USING (order_month)
    GROUP BY ALL
)
WINDOW in_time AS (ORDER BY order_month)
