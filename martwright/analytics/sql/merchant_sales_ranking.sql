WITH ranked AS (
    SELECT
        year(order_date)::INTEGER AS order_year, coalesce(merchant_id, 'UNKNOWN') AS merchant_id,
        count(*) AS orders, sum(amount)::DOUBLE AS gross,
        rank() OVER (PARTITION BY order_year ORDER BY sum(amount) DESC) AS gross_rank
    FROM ledger_orders
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT this_year.*, last_year.gross_rank AS previous_rank
FROM ranked AS this_year
LEFT JOIN ranked AS last_year
    ON last_year.merchant_id = this_year.merchant_id AND last_year.order_year = this_year.order_year - 1
