WITH priced AS (
    SELECT order_id, count(*) AS price_rows, list_distinct(list(line_no)) AS price_lines,
           coalesce(sum(as_price(price) * as_quantity(quantity)), 0)::DOUBLE AS line_gross
    FROM (SELECT DISTINCT * FROM line_item_data_prices)
    GROUP BY order_id
), stocked AS (
    SELECT order_id, count(*) AS product_rows, list_distinct(list(line_no)) AS product_lines
    FROM (SELECT DISTINCT * FROM line_item_data_products)
    GROUP BY order_id
)
SELECT
    order_id, price_rows, product_rows, price_rows * product_rows AS joined_rows,
    line_gross, line_gross * (product_rows - 1) AS overstated_gross,
    len(price_lines) + len(product_lines) - 2 * len(list_intersect(price_lines, product_lines)) AS unpaired_lines
FROM priced JOIN stocked USING (order_id)
WHERE product_rows >= 2 AND order_id IN (SELECT order_id FROM order_data)
