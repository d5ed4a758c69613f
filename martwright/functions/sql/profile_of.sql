-- One row per column of a table, with its type and the counts of a quality report.
SELECT
    column_name,
    replace(replace(lower(any_value(cell.kind)), 'varchar', 'string'), 'timestamp', 'timestamp_ntz') AS data_type,
    count(*) AS row_count,
    count(*) OVER () AS column_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM $1)) AS duplicate_rows,
    count(*) - count(cell.content) AS null_count,
    count(DISTINCT cell.content) AS distinct_count,
    coalesce(bool_or(regexp_matches(cell.content, '-02-3[01]')), false) AS has_bad_date
FROM (
    UNPIVOT (SELECT {'content': CAST(COLUMNS(*) AS VARCHAR), 'kind': typeof(COLUMNS(*))} FROM $1)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
GROUP BY column_name
