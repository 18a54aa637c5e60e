WITH b AS (SELECT update_id, any_value(username) AS username FROM bot_updates GROUP BY update_id)
SELECT update_id, username,
  regexp_replace(regexp_replace(coalesce(username, ''), '^@+', ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS handle
FROM b
