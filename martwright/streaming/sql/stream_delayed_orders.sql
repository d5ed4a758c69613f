WITH promises AS (
    SELECT DISTINCT order_id, ordered + promised::INTEGER AS promised_date
    FROM (SELECT order_id, as_time(transaction_date)::DATE AS ordered, as_days(estimated_arrival) AS promised
          FROM order_data)
    WHERE ordered IS NOT NULL AND promised BETWEEN 0 AND 3650
)
SELECT *, promised_date + delay_in_days::INTEGER AS expected_date
FROM promises
JOIN (SELECT DISTINCT order_id, delay_in_days FROM order_delays WHERE delay_in_days BETWEEN 1 AND 3650) USING (order_id)
