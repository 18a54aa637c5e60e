WITH c AS (SELECT update_id, any_value(tg_user_id) AS tg_user_id, any_value(username) AS username,
             any_value(phone_number) AS phone FROM bot_updates WHERE kind = 'contact' GROUP BY update_id),
h AS (SELECT *, regexp_replace(regexp_replace(coalesce(username, ''), '^@+', ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS handle,
        regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS d FROM c),
p AS (SELECT *, CASE WHEN length(d) = 11 AND starts_with(d, '7') THEN '8' || substr(d, 2) ELSE d END AS shared FROM h),
u AS (SELECT id, telegram, regexp_replace(coalesce(phone_number, ''), '[^0-9]', '', 'g') AS d FROM users),
s AS (SELECT id, telegram, CASE WHEN length(d) = 11 AND starts_with(d, '7') THEN '8' || substr(d, 2) ELSE d END AS site FROM u)
SELECT p.update_id, p.tg_user_id, p.handle, CASE WHEN p.handle <> '' THEN s.id END AS user_id,
  CASE WHEN p.handle = '' THEN 'NO_USERNAME' WHEN s.id IS NULL THEN 'NOT_FOUND' WHEN s.site = '' THEN 'NO_SITE_PHONE'
       WHEN s.site <> p.shared THEN 'PHONE_MISMATCH' ELSE 'VERIFIED' END AS outcome
FROM p LEFT JOIN s ON s.telegram = p.handle
