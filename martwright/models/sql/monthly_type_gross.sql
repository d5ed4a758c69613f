-- Each product type's gross in every month of the orders' range, 0 where it sold nothing.
WITH sold AS (
    SELECT product_type, order_month, sum(ledger_lines.amount)::DOUBLE AS total
    FROM ledger_lines JOIN ledger_orders USING (order_id)
    WHERE order_month IS NOT NULL
    GROUP BY ALL
)
SELECT product_type, order_month, year(order_month) * 12 + month(order_month) AS month_no, coalesce(total, 0) AS gross
FROM (SELECT product_type, unnest((SELECT list(order_month) FROM order_months)) AS order_month FROM sold
      GROUP BY product_type)
LEFT JOIN sold USING (product_type, order_month)
