WITH loads AS (
    SELECT *, if(CREATION_DATE >= TIMESTAMP '2020-01-01', 2, 1) AS load_no
    FROM clean_merchant_data
    WHERE MERCHANT_ID <> 'UNKNOWN'
), latest AS (
    SELECT *, min(load_no) OVER (PARTITION BY MERCHANT_ID) AS first_load
    FROM loads
    QUALIFY row_number() OVER (
        PARTITION BY MERCHANT_ID
        ORDER BY load_no DESC, CREATION_DATE DESC NULLS LAST, "NAME" DESC, COUNTRY DESC, CONTACT_NUMBER DESC NULLS LAST
    ) = 1
)
SELECT
    row_number() OVER (ORDER BY first_load, MERCHANT_ID) AS MERCHANT_REFERENCE_NUMBER,
    MERCHANT_ID,
    COLUMNS(['NAME', 'COUNTRY', 'CONTACT_NUMBER', 'CREATION_DATE']) AS "MERCHANT_\0",
    CASE WHEN load_no = 1 THEN 'kept' WHEN first_load = 1 THEN 'updated' ELSE 'inserted' END AS last_action
FROM latest
