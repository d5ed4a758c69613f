-- Every month from the first to the last with an order.
SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
FROM ledger_orders
