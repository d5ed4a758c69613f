WITH daily AS (
    SELECT coalesce(merchant_id, 'UNKNOWN') AS merchant_id, order_date, count(*) AS placed, sum(amount) AS total
    FROM ledger_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    merchant_id, order_date, placed AS orders, total::DOUBLE AS gross,
    (sum(placed) OVER four_weeks)::BIGINT AS orders_28d,
    (sum(total) OVER four_weeks)::DOUBLE AS gross_28d,
    (sum(total) OVER (PARTITION BY merchant_id, year(order_date) ORDER BY order_date))::DOUBLE AS gross_ytd
FROM daily
WINDOW four_weeks AS (PARTITION BY merchant_id ORDER BY order_date RANGE INTERVAL 27 DAYS PRECEDING)
