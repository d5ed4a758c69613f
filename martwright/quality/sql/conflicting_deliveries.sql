WITH readings AS (
    SELECT 'order_data' AS table_name, order_id, 0 AS line_no, unnest([
        ['user_id', user_id, user_id],
        ['estimated_arrival', estimated_arrival, as_days(estimated_arrival)::VARCHAR],
        ['transaction_date', transaction_date, as_time(transaction_date)::DATE::VARCHAR]
    ]) AS cell FROM order_data
    UNION ALL SELECT 'line_item_data_prices', order_id, line_no, unnest([
        ['price', price, as_price(price)::VARCHAR], ['quantity', quantity, as_quantity(quantity)::VARCHAR]
    ]) FROM line_item_data_prices
    UNION ALL SELECT 'line_item_data_products', order_id, line_no, ['product_id', product_id, product_id]
    FROM line_item_data_products
    UNION ALL SELECT 'order_delays', order_id, 0, ['delay_in_days', delay_in_days::VARCHAR, delay_in_days::VARCHAR]
    FROM order_delays
    UNION ALL SELECT 'order_with_merchant_data', order_id, 0, unnest([
        ['merchant_id', merchant_id, merchant_id], ['staff_id', staff_id, staff_id]
    ]) FROM order_with_merchant_data
    UNION ALL SELECT 'transactional_campaign_data', order_id, 0, unnest([
        ['campaign_id', campaign_id, campaign_id],
        ['availed', availed::VARCHAR, availed::VARCHAR],
        ['estimated_arrival', estimated_arrival, as_days(estimated_arrival)::VARCHAR],
        ['transaction_date', transaction_date, as_time(transaction_date)::DATE::VARCHAR]
    ]) FROM transactional_campaign_data
), seen AS (
    SELECT table_name, cell[1] AS column_name, count(DISTINCT cell[2]) AS spellings, count(DISTINCT cell[3]) AS meanings
    FROM readings
    WHERE order_id IS NOT NULL AND line_no IS NOT NULL
    GROUP BY table_name, column_name, order_id, line_no
)
SELECT
    table_name, column_name, count(*) AS key_count, count(*) FILTER (meanings > 1) AS conflicting_keys,
    count(*) FILTER (meanings <= 1 AND spellings > 1) AS respelled_keys
FROM seen
GROUP BY ALL
