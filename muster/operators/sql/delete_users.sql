WITH r AS (SELECT seq, any_value(target_id) AS target_id FROM requests WHERE op = 'delete_user' GROUP BY seq),
refs AS (SELECT created_by AS id FROM club_events UNION SELECT user_id FROM user_events
         UNION SELECT user_id FROM user_achievements UNION SELECT awarded_by FROM user_achievements
         UNION SELECT created_by FROM news UNION SELECT user_id FROM notifications),
x AS (SELECT r.*, u.id IS NOT NULL AS found, f.id IS NOT NULL AS referenced,
        r.seq = min(r.seq) OVER (PARTITION BY r.target_id) AS first
      FROM r LEFT JOIN users u ON u.id = r.target_id LEFT JOIN refs f ON f.id = r.target_id)
SELECT seq, target_id AS user_id,
  CASE WHEN target_id IS NULL OR NOT found THEN 'NOT_FOUND' WHEN referenced THEN 'FK_RESTRICT'
       WHEN first THEN 'DELETED' ELSE 'NOT_FOUND' END AS outcome
FROM x
