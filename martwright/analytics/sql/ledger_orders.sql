-- Each order once, with its time, buyer, exact gross, sellers, delay and chosen offer.
SELECT
    order_id, order_time, order_time::DATE AS order_date, date_trunc('month', order_time)::DATE AS order_month, user_id,
    coalesce(amount, 0) AS amount, merchant_id, staff_id, coalesce(delay, 0) AS delay,
    if(rate IS NULL, 'CAMPAIGN00000', campaign_id) AS campaign_id, coalesce(availed = 1, false) AS taken,
    coalesce(rate, 0) AS rate
FROM (
    SELECT order_id, min(as_time(transaction_date)) AS order_time, min(user_id) AS user_id
    FROM order_data
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (SELECT order_id, sum(amount) AS amount FROM ledger_lines GROUP BY ALL) USING (order_id)
LEFT JOIN (
    SELECT order_id, min(merchant_id) AS merchant_id, min(staff_id) AS staff_id FROM order_with_merchant_data
    GROUP BY ALL
) USING (order_id)
LEFT JOIN (SELECT order_id, max(delay_in_days) AS delay FROM order_delays GROUP BY ALL) USING (order_id)
LEFT JOIN (
    SELECT order_id, campaign_id, availed
    FROM transactional_campaign_data
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY availed IS DISTINCT FROM 1, campaign_id NULLS LAST) = 1
) USING (order_id)
LEFT JOIN (SELECT CAMPAIGN_ID, coalesce(max(DISCOUNT), 0) AS rate FROM clean_campaign_data GROUP BY ALL)
    USING (campaign_id)
