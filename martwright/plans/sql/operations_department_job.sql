SELECT 'order_data_concat' AS table_name, * FROM profile_of(clean_order_data)
UNION ALL SELECT 'line_item_data_prices_concat', * FROM profile_of(clean_line_prices)
UNION ALL SELECT 'line_item_data_products_concat', * FROM profile_of(clean_line_products)
UNION ALL SELECT 'order_delays_cleaned', * FROM profile_of(clean_order_delays)
