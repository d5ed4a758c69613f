SELECT *, coalesce(price * quantity, 0) AS gross
FROM (
    SELECT order_id, line_no, as_price(price)::DOUBLE AS price, as_quantity(quantity)::DOUBLE AS quantity
    FROM (SELECT DISTINCT order_id, line_no, price, quantity FROM line_item_data_prices WHERE order_id IS NOT NULL)
)
