WITH r AS (SELECT seq, any_value(body) AS body FROM requests WHERE op = 'check_phone' GROUP BY seq),
j AS (SELECT seq, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM r),
p AS (SELECT seq, nullif(regexp_replace(j->>'phone_number', '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS phone FROM j),
owners AS (SELECT phone_number, min(id) AS user_id FROM users GROUP BY phone_number)
SELECT p.seq, p.phone, o.user_id IS NOT NULL AS exists, o.user_id,
  CASE WHEN p.phone IS NULL THEN 'BAD_REQUEST' WHEN o.user_id IS NOT NULL THEN 'found' ELSE 'not_found' END AS status
FROM p LEFT JOIN owners o ON o.phone_number = p.phone
