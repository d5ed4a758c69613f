WITH verdicts AS (
    SELECT
        table_name,
        id,
        number IS NULL AS key_not_null,
        row_number() OVER (PARTITION BY table_name, number) > 1 AS key_unique,
        id IS NULL AS id_not_null,
        id = 'UNKNOWN' AS id_known,
        row_number() OVER (PARTITION BY table_name, id) > 1 AS id_unique
    FROM dimension_keys
)
SELECT
    table_name,
    "rule",
    count(*) FILTER (broken) AS bad_rows,
    min(id) FILTER (broken) AS example_id,
    CASE WHEN bad_rows = 0 THEN 'ok' WHEN "rule" IN ('id_known', 'id_unique') THEN 'warning' ELSE 'error' END AS status
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (table_name, id)) INTO NAME "rule" VALUE broken)
GROUP BY table_name, "rule"
