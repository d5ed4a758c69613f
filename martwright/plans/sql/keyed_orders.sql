-- The orders with everything but their lines: dimension keys, delay and promotion.
SELECT
    USER_REFERENCE_NUMBER,
    coalesce(CAMPAIGN_REFERENCE_NUMBER, -1) AS CAMPAIGN_REFERENCE_NUMBER,
    STAFF_REFERENCE_NUMBER,
    MERCHANT_REFERENCE_NUMBER,
    order_id AS ORDER_ID,
    estimated_arrival AS ORDER_ESTIMATED_ARRIVAL,
    clean_order_data.transaction_date AS ORDER_TRANSACTION_DATE,
    coalesce(delay_in_days, 0) AS DELAY_IN_DAYS,
    CASE AVAILED WHEN 1 THEN 'Availed' WHEN 0 THEN 'Not Availed' ELSE 'Not Applicable' END AS ORDER_W_PROMO,
    clean_order_data.source_file AS order_file
FROM clean_order_data
LEFT JOIN clean_order_delays USING (order_id)
LEFT JOIN clean_campaign_transactions USING (order_id)
LEFT JOIN clean_order_merchant USING (order_id)
LEFT JOIN dim_user USING (user_id)
LEFT JOIN dim_campaign USING (campaign_id)
LEFT JOIN dim_staff USING (staff_id)
LEFT JOIN dim_merchant USING (merchant_id)
