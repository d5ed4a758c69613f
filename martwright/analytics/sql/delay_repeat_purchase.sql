WITH judged AS (
    SELECT
        CASE WHEN delay >= 8 THEN '8_plus' WHEN delay >= 4 THEN '4_7'
            WHEN delay >= 1 THEN '1_3' ELSE 'on_time' END AS delay_band,
        later.order_date - placed.order_date AS gap
    FROM buyer_orders AS placed
    ASOF LEFT JOIN (SELECT DISTINCT user_id, order_date FROM buyer_orders) AS later
        ON placed.user_id = later.user_id AND placed.order_date < later.order_date
    WHERE placed.order_date + 90 <= (SELECT max(order_date) FROM buyer_orders)
)
SELECT
    delay_band, count(*) AS orders, count(*) FILTER (gap <= 90) AS repeated_orders,
    repeated_orders / count(*) AS repeat_share, avg(gap) FILTER (gap <= 90) AS mean_gap_days
FROM judged
GROUP BY delay_band
