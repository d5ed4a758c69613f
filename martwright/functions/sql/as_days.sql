-- The whole days of a promised arrival, else null.
TRY_CAST(trunc(TRY_CAST(regexp_extract(replace($1, 'days', ''), '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE))
    AS BIGINT)
