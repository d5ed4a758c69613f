SELECT *, if(table_name = 'fact_order', 2, 1) AS written_in_run FROM full_refresh
