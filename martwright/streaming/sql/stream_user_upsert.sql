SELECT *
FROM (
    SELECT user_id, as_time(creation_date) AS creation_time, coalesce(name, 'UNKNOWN') AS "name",
           coalesce(country, 'UNKNOWN') AS country, coalesce(user_type, 'UNKNOWN') AS user_type
    FROM user_data
    WHERE user_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY creation_time DESC NULLS LAST, "name" DESC, country DESC, user_type DESC
) = 1
