-- All the digits of a text as one 64-bit number, else null.
TRY_CAST(regexp_replace($1, '\D', '', 'g') AS BIGINT)
