SELECT * EXCLUDE (unnamed_0), piece_of(source_file) || '_cleaned' AS original_table_name
FROM (SELECT DISTINCT * FROM line_item_data_products)
