WITH states AS (
    SELECT user_id, as_time(creation_date) AS valid_from,
           max([coalesce(city, 'UNKNOWN'), coalesce(country, 'UNKNOWN'), coalesce(user_type, 'UNKNOWN')]) AS tracked
    FROM user_data
    WHERE user_id IS NOT NULL AND valid_from IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT
    user_id, row_number() OVER in_time AS "version", tracked[1] AS city, tracked[2] AS country, tracked[3] AS user_type,
    valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY user_id ORDER BY valid_from)
