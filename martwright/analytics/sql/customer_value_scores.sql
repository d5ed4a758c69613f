WITH buyers AS (
    SELECT user_id, max(max(order_date)) OVER () - max(order_date) AS recency_days, count(*) AS placed,
           sum(amount) AS spent, count(*) OVER () AS everyone
    FROM buyer_orders
    GROUP BY user_id
)
SELECT
    user_id, recency_days, placed AS orders, spent::DOUBLE AS gross,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY placed) - 1) // everyone)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // everyone)::INTEGER AS monetary_score
FROM buyers
