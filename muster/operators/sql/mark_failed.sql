WITH r AS (SELECT seq, any_value(target_id) AS id, any_value(body) AS body FROM requests WHERE op = 'mark_failed' GROUP BY seq),
e AS (SELECT seq, id, CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT' THEN body->>'error' END) END AS error FROM r),
g AS (SELECT id, count(*) AS n, arg_max(error, seq) AS last_error FROM e GROUP BY id)
SELECT n.id AS notification_id, 'failed' AS status, CAST(n.retry_count + g.n AS INTEGER) AS retry_count, g.last_error
FROM notifications n JOIN g ON g.id = n.id
