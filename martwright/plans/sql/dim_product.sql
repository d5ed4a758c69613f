SELECT row_number() OVER (ORDER BY described) AS PRODUCT_REFERENCE_NUMBER, *
FROM (SELECT * EXCLUDE (SOURCE_FILE) FROM clean_product_list) AS described
UNION ALL
SELECT -1, 'PRODUCT00000', 'No Product', 'No Product'
