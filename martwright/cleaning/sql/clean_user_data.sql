SELECT
    coalesce(user_id, 'UNKNOWN') AS USER_ID,
    as_time(creation_date) AS CREATION_DATE,
    coalesce(name, 'UNKNOWN') AS "NAME",
    coalesce(street, 'UNKNOWN') AS STREET,
    coalesce(state, 'UNKNOWN') AS STATE,
    coalesce(city, 'UNKNOWN') AS CITY,
    coalesce(country, 'UNKNOWN') AS COUNTRY,
    as_time(birthdate) AS BIRTHDATE,
    coalesce(gender, 'UNKNOWN') AS GENDER,
    coalesce(device_address, 'UNKNOWN') AS DEVICE_ADDRESS,
    coalesce(user_type, 'UNKNOWN') AS USER_TYPE,
    source_file AS SOURCE_FILE
FROM (SELECT DISTINCT * FROM user_data)
