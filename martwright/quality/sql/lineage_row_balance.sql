WITH delivered (table_name, content, unnamed_0, source_file) AS (
    SELECT 'order_data', [order_id, user_id, estimated_arrival, transaction_date], unnamed_0, source_file
    FROM order_data
    UNION ALL
    SELECT 'line_item_data_prices', [order_id, line_no::VARCHAR, price, quantity], unnamed_0, source_file
    FROM line_item_data_prices
    UNION ALL
    SELECT 'line_item_data_products', [order_id, line_no::VARCHAR, product_id], unnamed_0, source_file
    FROM line_item_data_products
    UNION ALL
    SELECT 'order_with_merchant_data', [order_id, merchant_id, staff_id], unnamed_0, source_file
    FROM order_with_merchant_data
), judged AS (
    SELECT *, CASE
        WHEN copy_no > 1 THEN 'exact'
        WHEN row_number() OVER (PARTITION BY table_name, source_file, content ORDER BY copy_no) > 1 THEN 'index'
        WHEN rank() OVER (PARTITION BY table_name, content ORDER BY piece_name) > 1 THEN 'resent'
        ELSE 'new'
    END AS kind
    FROM (
        SELECT *, piece_of(source_file) AS piece_name,
               row_number() OVER (PARTITION BY table_name, source_file, content, unnamed_0) AS copy_no
        FROM delivered
    )
)
SELECT
    table_name, source_file, piece_name,
    count(*) AS raw_rows,
    count(*) FILTER (kind = 'exact') AS exact_repeats,
    count(*) FILTER (kind = 'index') AS index_repeats,
    count(*) FILTER (kind = 'resent') AS resent_rows,
    count(*) FILTER (kind = 'new') AS new_rows
FROM judged
GROUP BY ALL
