SELECT
    order_id, line_no, price::DOUBLE AS price, as_quantity(quantity)::DOUBLE AS quantity,
    source_file, piece_of(source_file) || '_cleaned' AS original_table_name
FROM (SELECT DISTINCT * REPLACE (as_price(price) AS price) FROM line_item_data_prices)
