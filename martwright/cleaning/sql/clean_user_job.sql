-- SQL decodes only CSV, so this holds as long as no job file is sent again in another format.
WITH texts AS (
    SELECT file_path, split_part(file_path, '/', 2) AS file, modified_at,
           ltrim(TRY(decode(content)), chr(65279)) AS body
    FROM landing_files
    WHERE regexp_full_match(file_path, 'customer_management/user_job[^/]*\.csv')
), grids AS (
    SELECT *, [
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')
    ] AS grid
    FROM texts
    WHERE len(regexp_extract_all(body, '"')) % 2 = 0
), loaded AS (
    SELECT file, grid
    FROM grids
    WHERE list_max([len(line) FOR line IN grid]) = len(grid[1])
    QUALIFY row_number() OVER (PARTITION BY piece_of(file) ORDER BY modified_at DESC, file_path DESC) = 1
), records AS (
    SELECT file, header, [
        if(field IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field)
        FOR field IN line
    ] AS fields
    FROM (SELECT file, grid[1] AS header, unnest(grid[2:]) AS line FROM loaded)
), jobs AS (
    SELECT DISTINCT
        fields[list_position(header, 'user_id')] AS id,
        fields[list_position(header, 'job_title')] AS title,
        fields[list_position(header, 'job_level')] AS grade,
        file
    FROM records
)
SELECT
    coalesce(id, 'UNKNOWN') AS USER_ID, coalesce(title, 'UNKNOWN') AS JOB_TITLE,
        coalesce(grade, 'UNKNOWN') AS JOB_LEVEL,
    file AS SOURCE_FILE, piece_of(file) || '_cleaned' AS original_table_name
FROM jobs
