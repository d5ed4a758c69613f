SELECT
    coalesce(product_id, 'UNKNOWN') AS PRODUCT_ID,
    coalesce(product_name, 'UNKNOWN') AS PRODUCT_NAME,
    if(product_type = 'toolss', 'tools', coalesce(product_type, 'UNKNOWN')) AS PRODUCT_TYPE,
    source_file AS SOURCE_FILE
FROM (SELECT DISTINCT * EXCLUDE (unnamed_0) FROM product_list)
