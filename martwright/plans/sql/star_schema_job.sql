WITH uses AS (
    SELECT 'dim_' || lower(split_part(link, '_', 1)) AS table_name, number
    FROM (UNPIVOT (SELECT COLUMNS('_REFERENCE_NUMBER') FROM fact_order) ON COLUMNS(*) INTO NAME link VALUE number)
)
SELECT *
FROM (
    SELECT table_name, count(*) AS row_count, min(number) AS min_key, max(number) AS max_key,
           count(DISTINCT id) AS distinct_ids
    FROM (SELECT * FROM dimension_keys UNION ALL SELECT 'fact_order', ORDER_REFERENCE_NUMBER, ORDER_ID FROM fact_order)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT table_name, count(*) FILTER (number > 0) AS linked_fact_rows, count(DISTINCT number) AS used_keys
    FROM uses
    GROUP BY ALL
) USING (table_name)
