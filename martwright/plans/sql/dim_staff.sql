SELECT row_number() OVER (ORDER BY described) AS STAFF_REFERENCE_NUMBER, *
FROM (SELECT STAFF_ID, COLUMNS(* EXCLUDE (STAFF_ID, SOURCE_FILE)) AS "STAFF_\0" FROM clean_staff_data) AS described
