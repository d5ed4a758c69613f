SELECT
    coalesce(merchant_id, 'UNKNOWN') AS MERCHANT_ID,
    coalesce(name, 'UNKNOWN') AS "NAME",
    coalesce(street, 'UNKNOWN') AS STREET,
    coalesce(city, 'UNKNOWN') AS CITY,
    coalesce(state, 'UNKNOWN') AS STATE,
    coalesce(country, 'UNKNOWN') AS COUNTRY,
    as_phone(contact_number) AS CONTACT_NUMBER,
    as_time(creation_date) AS CREATION_DATE,
    source_file AS SOURCE_FILE
FROM (SELECT DISTINCT * EXCLUDE (unnamed_0) FROM merchant_data)
