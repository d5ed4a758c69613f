WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS alone FROM basket_items)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    count(*) / a.alone AS confidence_ab, count(*) / b.alone AS confidence_ba,
    count(*) * (SELECT count(DISTINCT order_id) FROM basket_items) / (a.alone * b.alone) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.alone, b.alone
HAVING count(*) >= 10
