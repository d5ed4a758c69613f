SELECT
    coalesce(order_id, 'UNKNOWN') AS ORDER_ID,
    coalesce(merchant_id, 'UNKNOWN') AS MERCHANT_ID,
    coalesce(staff_id, 'UNKNOWN') AS STAFF_ID,
    source_file AS SOURCE_FILE,
    piece_of(source_file) || '_cleaned' AS original_table_name
FROM (SELECT DISTINCT * EXCLUDE (unnamed_0) FROM order_with_merchant_data)
