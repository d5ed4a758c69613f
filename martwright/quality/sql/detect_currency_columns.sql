WITH cells (table_name, source_file, column_name, content) AS (
    SELECT 'order_data', source_file, unnest(['order_id', 'user_id', 'estimated_arrival', 'transaction_date']),
           unnest([order_id, user_id, estimated_arrival, transaction_date])
    FROM order_data
    UNION ALL
    SELECT 'line_item_data_prices', source_file, unnest(['order_id', 'price', 'quantity']),
           unnest([order_id, price, quantity])
    FROM line_item_data_prices
    UNION ALL
    SELECT 'line_item_data_products', source_file, unnest(['order_id', 'product_id']), unnest([order_id, product_id])
    FROM line_item_data_products
    UNION ALL
    SELECT 'order_delays', source_file, 'order_id', order_id FROM order_delays
)
SELECT
    table_name, source_file, column_name,
    count(content) AS filled_cells,
    count(*) FILTER (regexp_matches(content, '[$€₱¥£]')) AS currency_cells,
    currency_cells > 0 AS is_currency,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(regexp_extract_all(content, '[$€₱¥£]'))))), ''),
        '') AS symbols
FROM cells
GROUP BY table_name, source_file, column_name
