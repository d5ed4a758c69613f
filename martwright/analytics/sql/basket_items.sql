SELECT DISTINCT order_id, product_id FROM line_item_data_products WHERE order_id IS NOT NULL AND product_id IS NOT NULL
