WITH r AS (SELECT seq, any_value(body) AS body FROM requests WHERE op IN ('auth_telegram', 'check_phone') GROUP BY seq),
j AS (SELECT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM r),
probes AS (SELECT DISTINCT j->>'phone_number' AS phone_number FROM j WHERE j->>'phone_number' IS NOT NULL),
owners AS (SELECT phone_number, min(id) AS user_id, count(*) AS sharing FROM users GROUP BY phone_number)
SELECT p.phone_number, o.user_id, o.user_id IS NOT NULL AS found, CAST(coalesce(o.sharing, 0) AS BIGINT) AS sharing
FROM probes p LEFT JOIN owners o ON o.phone_number = p.phone_number
