WITH r AS (SELECT seq, any_value(body) AS body FROM requests WHERE op = 'auth_telegram' GROUP BY seq),
j AS (SELECT seq, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM r),
c AS (SELECT seq, j IS NOT NULL AS ok, j->>'phone_number' AS phone, j->>'username' AS username,
        CASE WHEN json_type(j, '$.telegram_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'telegram_id' AS BIGINT) END AS chat_id
      FROM j),
m AS (SELECT c.*, (SELECT min(id) FROM users u WHERE u.phone_number = c.phone) AS u1,
        (SELECT min(id) FROM users u WHERE u.telegram = c.username) AS u2,
        (SELECT min(id) FROM users u WHERE u.telegram_id = c.chat_id AND c.chat_id <> 0) AS u3
      FROM c),
o AS (SELECT *, NOT ok OR phone IS NULL OR regexp_replace(phone, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' AS bad FROM m)
SELECT seq,
  CASE WHEN bad THEN 'BAD_REQUEST' WHEN coalesce(u1, u2, u3) IS NOT NULL THEN 'MATCHED' ELSE 'NOT_FOUND' END AS outcome,
  CASE WHEN NOT bad THEN coalesce(u1, u2, u3) END AS user_id,
  CASE WHEN bad THEN NULL WHEN u1 IS NOT NULL THEN 'phone' WHEN u2 IS NOT NULL THEN 'handle'
       WHEN u3 IS NOT NULL THEN 'chat_id' END AS matched_by
FROM o
