WITH pointers (table_name, column_name, parent_table, id) AS (
    SELECT 'line_item_data_prices', 'order_id', 'order_data', order_id FROM line_item_data_prices
    UNION ALL SELECT 'line_item_data_products', 'order_id', 'order_data', order_id FROM line_item_data_products
    UNION ALL SELECT 'order_delays', 'order_id', 'order_data', order_id FROM order_delays
    UNION ALL SELECT 'order_with_merchant_data', 'order_id', 'order_data', order_id FROM order_with_merchant_data
    UNION ALL SELECT 'transactional_campaign_data', 'order_id', 'order_data', order_id FROM transactional_campaign_data
    UNION ALL SELECT 'order_data', 'user_id', 'user_data', user_id FROM order_data
    UNION ALL SELECT 'line_item_data_products', 'product_id', 'product_list', product_id FROM line_item_data_products
    UNION ALL SELECT 'order_with_merchant_data', 'merchant_id', 'merchant_data', merchant_id
        FROM order_with_merchant_data
    UNION ALL SELECT 'order_with_merchant_data', 'staff_id', 'staff_data', staff_id FROM order_with_merchant_data
    UNION ALL SELECT 'transactional_campaign_data', 'campaign_id', 'campaign_data', campaign_id
        FROM transactional_campaign_data
), listed (parent_table, id, found) AS (
    SELECT 'order_data', order_id, true FROM order_data
    UNION SELECT 'user_data', user_id, true FROM user_data
    UNION SELECT 'product_list', product_id, true FROM product_list
    UNION SELECT 'merchant_data', merchant_id, true FROM merchant_data
    UNION SELECT 'staff_data', staff_id, true FROM staff_data
    UNION SELECT 'campaign_data', nullif(regexp_extract(campaign_record, 'CAMPAIGN\d+'), ''), true FROM campaign_data
)
SELECT
    table_name, column_name, parent_table,
    count(*) AS row_count,
    count(*) - count(id) AS null_rows,
    count(id) FILTER (found IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (found IS NULL) AS orphan_ids
FROM pointers LEFT JOIN listed USING (parent_table, id)
GROUP BY ALL
