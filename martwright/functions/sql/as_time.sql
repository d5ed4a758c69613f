-- The time that ISO or month/day/year text names, else null.
CASE
    WHEN regexp_matches($1, '^0000|/0000| 24:|T24:|:6\d$') THEN NULL
    WHEN regexp_full_match($1, '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([ T]\d\d:\d\d:\d\d)?')
    THEN try_strptime(replace($1, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %H:%M:%S'])
END
