WITH RECURSIVE traits AS (
    SELECT user_id, [device_address] AS trait FROM user_data WHERE user_id IS NOT NULL AND device_address <> ''
    UNION
    SELECT user_id, [lower(trim(name, ' ')), as_time(birthdate)::DATE::VARCHAR]
    FROM user_data
    WHERE user_id IS NOT NULL AND trim(name, ' ') <> '' AND as_time(birthdate) IS NOT NULL
), links AS (
    SELECT user_id AS one, min(user_id) OVER (PARTITION BY trait) AS other FROM traits
), reached (user_id, origin) AS (
    SELECT user_id, user_id FROM user_data WHERE user_id IS NOT NULL
    UNION
    SELECT other, origin
    FROM reached JOIN (SELECT one, other FROM links UNION SELECT other, one FROM links) ON one = user_id
    WHERE origin < other
)
SELECT user_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY user_id
