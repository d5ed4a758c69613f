SELECT
    coalesce(order_id, 'UNKNOWN') AS ORDER_ID,
    coalesce(campaign_id, 'UNKNOWN') AS CAMPAIGN_ID,
    availed AS AVAILED,
    as_time(transaction_date)::DATE AS TRANSACTION_DATE,
    source_file AS SOURCE_FILE,
    coalesce(as_days(estimated_arrival), 0) AS ESTIMATED_ARRIVAL_DAYS
FROM (SELECT DISTINCT * EXCLUDE (unnamed_0) FROM transactional_campaign_data)
