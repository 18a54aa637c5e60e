WITH c AS (SELECT update_id, any_value(phone_number) AS raw FROM bot_updates WHERE kind = 'contact' GROUP BY update_id),
d AS (SELECT *, regexp_replace(coalesce(raw, ''), '[^0-9]', '', 'g') AS digits FROM c)
SELECT update_id, raw,
  CASE WHEN length(digits) = 11 AND starts_with(digits, '7') THEN '8' || substr(digits, 2) ELSE digits END AS phone
FROM d
