SELECT as_time(transaction_date)::DATE AS order_date, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS buyers
FROM order_data
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
