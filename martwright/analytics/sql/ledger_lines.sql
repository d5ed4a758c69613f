-- Each distinct price row with its exact units and gross, its currency, its product and that product's type.
SELECT
    order_id,
    coalesce(as_quantity(quantity), 0) AS units,
    coalesce(as_price(price) * as_quantity(quantity), 0) AS amount,
    coalesce(regexp_extract_all(price, '[$€₱¥£]')[1], '$') AS symbol,
    product_id,
    coalesce(listed_type, 'No Product') AS product_type
FROM (SELECT DISTINCT order_id, line_no, price, quantity FROM line_item_data_prices)
LEFT JOIN (
    SELECT order_id, line_no, min(product_id) AS product_id FROM line_item_data_products GROUP BY ALL
) USING (order_id, line_no)
LEFT JOIN (
    SELECT product_id, coalesce(min(if(product_type = 'toolss', 'tools', product_type)), 'UNKNOWN') AS listed_type
    FROM product_list
    GROUP BY ALL
) USING (product_id)
