SELECT 'product_list_cleaned' AS table_name, * FROM profile_of(clean_product_list)
