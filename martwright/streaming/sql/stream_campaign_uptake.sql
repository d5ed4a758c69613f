WITH offers AS (
    SELECT coalesce(listed.id, 'CAMPAIGN00000') AS id, coalesce(title, 'No Campaign') AS title, availed AS outcome
    FROM (SELECT DISTINCT order_id, campaign_id, availed FROM transactional_campaign_data WHERE order_id IS NOT NULL)
    LEFT JOIN (SELECT CAMPAIGN_ID AS id, min(CAMPAIGN_NAME) AS title FROM clean_campaign_data GROUP BY ALL) AS listed
        ON listed.id = campaign_id
)
SELECT
    id AS campaign_id,
    title AS campaign_name,
    count(*) FILTER (outcome = 1) AS availed,
    count(*) FILTER (outcome = 0) AS not_availed,
    count(*) - availed - not_availed AS not_applicable,
    availed / nullif(availed + not_availed, 0) AS uptake
FROM offers
GROUP BY id, title
