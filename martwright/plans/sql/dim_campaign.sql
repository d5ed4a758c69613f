SELECT row_number() OVER (ORDER BY described) AS CAMPAIGN_REFERENCE_NUMBER, *
FROM (SELECT * RENAME (DISCOUNT AS CAMPAIGN_DISCOUNT) FROM clean_campaign_data) AS described
UNION ALL
SELECT -1, 'CAMPAIGN00000', 'No Campaign', 'No Campaign', 0
