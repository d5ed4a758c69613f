WITH joined AS (
    SELECT user_id, min(order_month) AS cohort_month FROM buyer_orders GROUP BY ALL
), followed AS (
    SELECT *, unnest(generate_series(cohort_month, (SELECT max(order_month) FROM buyer_orders),
           INTERVAL 1 MONTH))::DATE AS order_month
    FROM joined
)
SELECT
    cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
    count(*) AS cohort_size, count(active) AS active_users, count(active) / count(*) AS retention
FROM followed
LEFT JOIN (SELECT DISTINCT user_id, order_month, true AS active FROM buyer_orders) USING (user_id, order_month)
GROUP BY ALL
