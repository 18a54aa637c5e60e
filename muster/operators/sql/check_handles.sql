WITH h AS (SELECT id, regexp_replace(telegram, '^@', '') AS handle FROM users),
r AS (SELECT *, CASE WHEN strlen(handle) < 5 THEN 'TOO_SHORT' WHEN strlen(handle) > 32 THEN 'TOO_LONG'
                     WHEN regexp_matches(handle, '^[0-9_]') THEN 'BAD_FIRST_CHAR'
                     WHEN regexp_matches(handle, '[^A-Za-z0-9_]') THEN 'INVALID_CHARS' END AS reason FROM h)
SELECT id, handle, reason IS NULL AS valid, reason FROM r
