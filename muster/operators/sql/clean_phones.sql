WITH u AS (SELECT id, phone_number AS raw,
             regexp_replace(phone_number, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM users),
d AS (SELECT *, regexp_replace(s, '[^0-9]', '', 'g') AS digits FROM u),
r AS (SELECT *, CASE WHEN s IS NULL OR s = '' THEN 'EMPTY'
                     WHEN regexp_matches(s, '[^0-9+ ()\-]') THEN 'INVALID_CHARS'
                     WHEN length(digits) <> 11 THEN 'INVALID_LENGTH'
                     WHEN substr(digits, 1, 1) NOT IN ('7', '8') THEN 'INVALID_PREFIX' END AS reason FROM d)
SELECT id, raw, CASE WHEN reason IS NULL THEN '8' || substr(digits, 2) END AS phone, reason FROM r
