WITH operations AS (
    SELECT order_id, min(as_time(transaction_date))::DATE AS operations_date,
           min(as_days(estimated_arrival)) AS operations_days
    FROM order_data
    GROUP BY order_id
), marketing AS (
    SELECT order_id, min(as_time(transaction_date))::DATE AS marketing_date,
           min(as_days(estimated_arrival)) AS marketing_days
    FROM transactional_campaign_data
    GROUP BY order_id
)
SELECT order_id, operations_date, marketing_date, operations_days, marketing_days, CASE
    WHEN operations_date <> marketing_date AND operations_days <> marketing_days THEN 'both'
    WHEN operations_date <> marketing_date THEN 'date'
    WHEN operations_days <> marketing_days THEN 'arrival'
END AS mismatch
FROM operations JOIN marketing USING (order_id)
WHERE mismatch IS NOT NULL
