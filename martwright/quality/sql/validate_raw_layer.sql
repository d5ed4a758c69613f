SELECT 'order_data' AS table_name, * FROM profile_of(order_data)
UNION ALL SELECT 'line_item_data_prices', * FROM profile_of(line_item_data_prices)
UNION ALL SELECT 'line_item_data_products', * FROM profile_of(line_item_data_products)
UNION ALL SELECT 'order_delays', * FROM profile_of(order_delays)
UNION ALL SELECT 'product_list', * FROM profile_of(product_list)
UNION ALL SELECT 'user_data', * FROM profile_of(user_data)
UNION ALL SELECT 'merchant_data', * FROM profile_of(merchant_data)
UNION ALL SELECT 'staff_data', * FROM profile_of(staff_data)
UNION ALL SELECT 'order_with_merchant_data', * FROM profile_of(order_with_merchant_data)
UNION ALL SELECT 'campaign_data', * FROM profile_of(campaign_data)
UNION ALL SELECT 'transactional_campaign_data', * FROM profile_of(transactional_campaign_data)
