SELECT row_number() OVER (ORDER BY described) AS MERCHANT_REFERENCE_NUMBER, *
FROM (
    SELECT MERCHANT_ID, COLUMNS(* EXCLUDE (MERCHANT_ID, SOURCE_FILE)) AS "MERCHANT_\0" FROM clean_merchant_data
) AS described
