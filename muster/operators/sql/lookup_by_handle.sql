WITH r AS (SELECT seq, any_value(body) AS body FROM requests WHERE op = 'auth_telegram' GROUP BY seq),
j AS (SELECT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM r),
p AS (SELECT DISTINCT j->>'username' AS username FROM j WHERE j->>'username' IS NOT NULL)
SELECT p.username, u.id AS user_id FROM p LEFT JOIN users u ON u.telegram = p.username
