-- SQL decodes only JSON, so this holds as long as no card file is sent again in another format.
WITH texts AS (
    SELECT file_path, split_part(file_path, '/', 2) AS file, modified_at, TRY_CAST(TRY(decode(content)) AS JSON) AS body
    FROM landing_files
    WHERE regexp_full_match(file_path, 'customer_management/user_credit_card[^/]*\.json')
), loaded AS (
    SELECT file, body
    FROM texts
    WHERE json_type(body) IN ('ARRAY', 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY piece_of(file) ORDER BY modified_at DESC, file_path DESC) = 1
), places AS (
    SELECT file, body, '/' || unnest(range(json_array_length(body)::BIGINT)) || '/{}' AS place
    FROM loaded WHERE json_type(body) = 'ARRAY'
    UNION ALL
    SELECT file, body, '/{}/' || unnest(flatten(json_keys(body, '$.*')))
    FROM loaded WHERE json_type(body) = 'OBJECT'
), cards AS (
    SELECT DISTINCT
        json_extract_string(body, format(place, 'user_id')) AS id,
        json_extract_string(body, format(place, 'credit_card_number')) AS card,
        json_extract_string(body, format(place, 'issuing_bank')) AS bank,
        file
    FROM places
)
SELECT
    coalesce(id, 'UNKNOWN') AS USER_ID,
    coalesce(card, 'UNKNOWN') AS CREDIT_CARD_NUMBER,
    upper(regexp_replace(coalesce(bank, 'UNKNOWN'), '([\pL\pN_])(bank)', '\1 \2', 'gi')) AS ISSUING_BANK,
    file AS SOURCE_FILE,
    piece_of(file) || '_cleaned' AS original_table_name
FROM cards
