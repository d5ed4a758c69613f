SELECT 'operation' AS department, 'order_data_concat' AS table_name, count(*) AS row_count FROM clean_order_data
UNION ALL SELECT 'operation', 'line_item_data_prices_concat', count(*) FROM clean_line_prices
UNION ALL SELECT 'operation', 'line_item_data_products_concat', count(*) FROM clean_line_products
UNION ALL SELECT 'operation', 'order_delays_cleaned', count(*) FROM clean_order_delays
UNION ALL SELECT 'business', 'product_list_cleaned', count(*) FROM clean_product_list
UNION ALL SELECT 'customer_management', 'user_data_cleaned', count(*) FROM clean_user_data
UNION ALL SELECT 'customer_management', 'user_job_concat', count(*) FROM clean_user_job
UNION ALL SELECT 'customer_management', 'user_credit_card_concat', count(*) FROM clean_user_credit_card
UNION ALL SELECT 'enterprise', 'merchant_data_cleaned', count(*) FROM clean_merchant_data
UNION ALL SELECT 'enterprise', 'staff_data_cleaned', count(*) FROM clean_staff_data
UNION ALL SELECT 'enterprise', 'order_with_merchant_data_concat', count(*) FROM clean_order_merchant
UNION ALL SELECT 'marketing', 'campaign_data_cleaned', count(*) FROM clean_campaign_data
UNION ALL SELECT 'marketing', 'transactional_campaign_data_cleaned', count(*) FROM clean_campaign_transactions
