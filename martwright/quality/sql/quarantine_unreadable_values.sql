WITH cells (table_name, column_name, raw_value, source_file) AS (
    SELECT 'order_data', unnest(['transaction_date', 'estimated_arrival']),
           unnest([transaction_date, estimated_arrival]), source_file
    FROM order_data
    UNION ALL
    SELECT 'line_item_data_prices', unnest(['price', 'quantity']), unnest([price, quantity]), source_file
    FROM line_item_data_prices
    UNION ALL
    SELECT 'user_data', unnest(['creation_date', 'birthdate']), unnest([creation_date, birthdate]), source_file
    FROM user_data
    UNION ALL
    SELECT 'merchant_data', unnest(['creation_date', 'contact_number']), unnest([creation_date, contact_number]),
           source_file
    FROM merchant_data
    UNION ALL
    SELECT 'staff_data', unnest(['creation_date', 'contact_number']), unnest([creation_date, contact_number]),
           source_file
    FROM staff_data
    UNION ALL
    SELECT 'transactional_campaign_data', unnest(['transaction_date', 'estimated_arrival']),
           unnest([transaction_date, estimated_arrival]), source_file
    FROM transactional_campaign_data
), judged AS (
    SELECT *, CASE column_name
        WHEN 'price' THEN if(as_price(raw_value) IS NULL, 'bad_price', NULL)
        WHEN 'quantity' THEN if(regexp_matches(raw_value, '\d'), NULL, 'bad_quantity')
        WHEN 'estimated_arrival' THEN if(as_days(raw_value) IS NULL, 'bad_arrival', NULL)
        WHEN 'contact_number' THEN if(as_phone(raw_value) IS NULL, 'bad_phone', NULL)
        ELSE if(as_time(raw_value) IS NULL, 'bad_date', NULL)
    END AS reason
    FROM cells
    WHERE raw_value IS NOT NULL
)
SELECT table_name, column_name, raw_value, reason, count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
