-- The number that a text's digits and dots spell, else null.
TRY_CAST(regexp_extract(regexp_replace($1, '[^0-9.]', '', 'g'), '^(\d+\.?\d*|\.\d+)$') AS DECIMAL(20, 6))
