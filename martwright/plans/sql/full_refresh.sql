SELECT department || '_staging_cleaned' AS schema_name, table_name, row_count FROM cleaned_row_counts
UNION ALL SELECT 'dw', table_name, count(*) FROM dimension_keys GROUP BY table_name
UNION ALL SELECT 'dw', 'fact_order', count(*) FROM fact_order
