WITH profiled AS (
    SELECT year(order_date)::INTEGER AS order_year, coalesce(kind, 'UNKNOWN') AS user_type,
           coalesce(home, 'UNKNOWN') AS country, user_id, amount
    FROM buyer_orders
    LEFT JOIN (SELECT user_id, min(user_type) AS kind, min(country) AS home FROM user_data GROUP BY ALL) USING (user_id)
)
SELECT
    grouping(order_year, user_type, country)::INTEGER AS grouping_level, order_year, user_type, country,
    count(*) AS orders, count(DISTINCT user_id) AS buyers, sum(amount)::DOUBLE AS gross
FROM profiled
GROUP BY CUBE (order_year, user_type, country)
HAVING count(*) > 0
