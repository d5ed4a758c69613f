WITH records AS (
    SELECT
        ltrim(campaign_record, '0123456789') AS record,
        regexp_replace(regexp_replace(record, 'CAMPAIGN\d+', '', 'g'), '\d+\s*(%|pct|percent)', '', 'g') AS rest,
        string_split(regexp_replace(rest, '^\s+|\s+$', '', 'g'), '"') AS parts
    FROM campaign_data
), fields AS (
    SELECT DISTINCT
        nullif(regexp_extract(record, 'CAMPAIGN\d+'), '') AS id,
        regexp_replace(nullif(parts[1], ''), '^\s+|\s+$', '', 'g') AS title,
        regexp_replace(nullif(array_to_string(parts[2:-2], '"'), ''), '^\s+|\s+$', '', 'g') AS description,
        regexp_extract(record, '(?i)\d+\s*(%|pct|percent)') AS mention
    FROM (SELECT coalesce(record, '') AS record, parts FROM records)
)
SELECT
    coalesce(id, 'UNKNOWN') AS CAMPAIGN_ID,
    coalesce(title, 'UNKNOWN') AS CAMPAIGN_NAME,
    coalesce(description, 'UNKNOWN') AS CAMPAIGN_DESCRIPTION,
    TRY_CAST(regexp_extract(mention, '\d+') AS DOUBLE) / 100 AS DISCOUNT
FROM fields
