SELECT
    coalesce(staff_id, 'UNKNOWN') AS STAFF_ID,
    coalesce(name, 'UNKNOWN') AS "NAME",
    coalesce(job_level, 'UNKNOWN') AS JOB_LEVEL,
    coalesce(street, 'UNKNOWN') AS STREET,
    coalesce(city, 'UNKNOWN') AS CITY,
    coalesce(state, 'UNKNOWN') AS STATE,
    -- Five names whose UTF-8 bytes were read as Latin-1, and one variant spelling.
    CASE country
        WHEN 'RÃ©union' THEN 'Réunion'
        WHEN 'Ã' || chr(133) || 'land Islands' THEN 'Åland Islands'
        WHEN 'Saint BarthÃ©lemy' THEN 'Saint Barthélemy'
        WHEN 'CuraÃ§ao' THEN 'Curaçao'
        WHEN 'CÃ´te d''Ivoire' THEN 'Côte d''Ivoire'
        WHEN 'Viet Nam' THEN 'Vietnam'
        ELSE coalesce(country, 'UNKNOWN')
    END AS COUNTRY,
    as_phone(contact_number) AS CONTACT_NUMBER,
    as_time(creation_date) AS CREATION_DATE,
    source_file AS SOURCE_FILE
FROM (SELECT DISTINCT * EXCLUDE (unnamed_0) FROM staff_data)
