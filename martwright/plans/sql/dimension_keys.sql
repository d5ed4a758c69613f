-- The key and the natural id of every member of every dimension.
SELECT 'dim_user' AS table_name, USER_REFERENCE_NUMBER AS number, USER_ID AS id FROM dim_user
UNION ALL SELECT 'dim_product', PRODUCT_REFERENCE_NUMBER, PRODUCT_ID FROM dim_product
UNION ALL SELECT 'dim_campaign', CAMPAIGN_REFERENCE_NUMBER, CAMPAIGN_ID FROM dim_campaign
UNION ALL SELECT 'dim_merchant', MERCHANT_REFERENCE_NUMBER, MERCHANT_ID FROM dim_merchant
UNION ALL SELECT 'dim_staff', STAFF_REFERENCE_NUMBER, STAFF_ID FROM dim_staff
