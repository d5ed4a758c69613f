WITH found(table_name, column_name, raw_value) AS (
    SELECT 'order_data', 'transaction_date', transaction_date FROM order_data
    UNION ALL SELECT 'transactional_campaign_data', 'transaction_date', transaction_date
        FROM transactional_campaign_data
    UNION ALL SELECT 'user_data', 'creation_date', creation_date FROM user_data
    UNION ALL SELECT 'user_data', 'birthdate', birthdate FROM user_data
    UNION ALL SELECT 'merchant_data', 'creation_date', creation_date FROM merchant_data
    UNION ALL SELECT 'staff_data', 'creation_date', creation_date FROM staff_data
), layouts(place, layout_name, form) AS (
    VALUES (1, 'iso', '\d{4}-\d\d-\d\d'), (2, 'month_first', '\d\d?/\d\d?/\d{4}'),
           (3, 'day_first', '\d\d?/\d\d?/\d{4}'), (4, 'year_first', '\d{4}/\d\d?/\d\d?'), (5, 'compact', '\d{8}')
), readings AS (
    SELECT
        *,
        regexp_extract(raw_value, '^[^ T]*') AS day_text,
        CASE place
            WHEN 1 THEN try_strptime(day_text, '%Y-%m-%d') WHEN 2 THEN try_strptime(day_text, '%m/%d/%Y')
            WHEN 3 THEN try_strptime(day_text, '%d/%m/%Y') WHEN 4 THEN try_strptime(day_text, '%Y/%m/%d')
            ELSE try_strptime(day_text, '%Y%m%d')
        END::DATE AS named_day,
        if(
            regexp_full_match(raw_value, form || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
                AND year(named_day) > 0,
            named_day + coalesce(TRY_CAST(regexp_extract(raw_value, '\d\d:.{5,12}') AS TIME), TIME '00:00'),
            NULL
        ) AS reading
    FROM (SELECT *, count(*) AS copies FROM found WHERE raw_value IS NOT NULL GROUP BY ALL), layouts
)
SELECT
    table_name, column_name, raw_value, arg_min(layout_name, place) FILTER (reading IS NOT NULL) AS layout,
    arg_min(reading, place) AS parsed_time, count(DISTINCT reading) > 1 AS ambiguous, min(copies) AS row_count
FROM readings
GROUP BY ALL
