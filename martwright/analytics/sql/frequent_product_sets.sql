WITH RECURSIVE held (order_id, chosen) AS (
    SELECT order_id, [product_id] FROM basket_items
    UNION ALL
    SELECT order_id, list_append(chosen, product_id)
    FROM held JOIN basket_items USING (order_id)
    WHERE product_id > chosen[-1]
    QUALIFY count(*) OVER (PARTITION BY chosen, product_id) >= 20
)
SELECT
    array_to_string(chosen, ',') AS products, len(chosen)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT count(DISTINCT order_id) FROM basket_items) AS support
FROM held
WHERE len(chosen) > 1
GROUP BY chosen
