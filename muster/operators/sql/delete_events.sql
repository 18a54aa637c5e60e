WITH r AS (SELECT seq, any_value(target_id) AS target_id FROM requests WHERE op = 'delete_event' GROUP BY seq),
x AS (SELECT r.*, e.id IS NOT NULL AS found,
        EXISTS (SELECT 1 FROM user_events ue WHERE ue.event_id = r.target_id) AS registered,
        r.seq = min(r.seq) OVER (PARTITION BY r.target_id) AS first
      FROM r LEFT JOIN club_events e ON e.id = r.target_id),
o AS (SELECT seq, target_id,
        CASE WHEN NOT found THEN 'NOT_FOUND' WHEN registered THEN 'FK_RESTRICT' WHEN first THEN 'DELETED' ELSE 'NOT_FOUND' END AS outcome
      FROM x)
SELECT seq, target_id AS event_id, outcome,
  CAST(CASE WHEN outcome = 'DELETED' THEN (SELECT count(*) FROM notifications n WHERE n.event_id = o.target_id) ELSE 0 END AS BIGINT) AS detached
FROM o
