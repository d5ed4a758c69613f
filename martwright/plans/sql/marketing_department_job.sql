SELECT 'campaign_data_cleaned' AS table_name, * FROM profile_of(clean_campaign_data)
UNION ALL SELECT 'transactional_campaign_data_cleaned', * FROM profile_of(clean_campaign_transactions)
