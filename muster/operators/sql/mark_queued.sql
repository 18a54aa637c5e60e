WITH r AS (SELECT seq, any_value(target_id) AS id FROM requests WHERE op = 'mark_queued' GROUP BY seq),
x AS (SELECT r.seq, r.id, n.status, r.seq = min(r.seq) OVER (PARTITION BY r.id) AS first FROM r LEFT JOIN notifications n ON n.id = r.id)
SELECT seq, id AS notification_id, CASE WHEN first AND status = 'pending' THEN 'APPLIED' ELSE 'NO_MATCH' END AS outcome FROM x
