-- The first unsigned number in a text, else null.
TRY_CAST(regexp_extract($1, '\d+(\.\d+)?') AS DECIMAL(16, 4))
