SELECT row_number() OVER (ORDER BY described) AS USER_REFERENCE_NUMBER, *
FROM (
    SELECT
        USER_ID, CREATION_DATE AS USER_CREATION_DATE, "NAME" AS USER_NAME, STREET AS USER_STREET,
        STATE AS USER_STATE, CITY AS USER_CITY, COUNTRY AS USER_COUNTRY, BIRTHDATE AS USER_BIRTHDATE,
        GENDER AS USER_GENDER, DEVICE_ADDRESS AS USER_DEVICE_ADDRESS, USER_TYPE,
        JOB_TITLE AS USER_JOB_TITLE, JOB_LEVEL AS USER_JOB_LEVEL,
        CREDIT_CARD_NUMBER AS USER_CREDIT_CARD_NUMBER, ISSUING_BANK AS USER_ISSUING_BANK
    FROM clean_user_data
    LEFT JOIN clean_user_job USING (USER_ID)
    LEFT JOIN clean_user_credit_card USING (USER_ID)
) AS described
