-- The table name of a file.
lower(translate(split_part($1, '.', 1), ' -', '__'))
