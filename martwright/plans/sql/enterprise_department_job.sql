SELECT 'merchant_data_cleaned' AS table_name, * FROM profile_of(clean_merchant_data)
UNION ALL SELECT 'staff_data_cleaned', * FROM profile_of(clean_staff_data)
UNION ALL SELECT 'order_with_merchant_data_concat', * FROM profile_of(clean_order_merchant)
