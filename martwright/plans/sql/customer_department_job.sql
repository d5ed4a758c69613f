SELECT 'user_data_cleaned' AS table_name, * FROM profile_of(clean_user_data)
UNION ALL SELECT 'user_job_concat', * FROM profile_of(clean_user_job)
UNION ALL SELECT 'user_credit_card_concat', * FROM profile_of(clean_user_credit_card)
