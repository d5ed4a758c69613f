WITH loaded AS (
    SELECT order_id, order_file < (SELECT max(source_file) FROM order_data) AS in_first
    FROM keyed_orders
    LEFT JOIN clean_line_prices USING (order_id)
    LEFT JOIN clean_line_products USING (order_id)
    LEFT JOIN dim_product USING (product_id)
)
SELECT 'create_if_absent' AS "mode", count(*) AS rows_after_first, count(*) AS rows_after_second,
       count(DISTINCT order_id) AS orders_after_second
FROM loaded
WHERE in_first
UNION ALL
SELECT 'replace', count(*) FILTER (in_first), count(*), count(DISTINCT order_id) FROM loaded
