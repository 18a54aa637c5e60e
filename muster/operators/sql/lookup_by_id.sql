WITH r AS (SELECT seq, any_value(op) AS op, any_value(target_id) AS target_id FROM requests
           WHERE op IN ('get_user', 'get_event', 'get_achievement', 'get_news') GROUP BY seq),
k AS (SELECT 'get_user' AS op, id, full_name AS title FROM users
      UNION ALL SELECT 'get_event', id, title FROM club_events
      UNION ALL SELECT 'get_achievement', id, achivements_name FROM achievements
      UNION ALL SELECT 'get_news', id, title FROM news)
SELECT r.seq, r.op, r.target_id, k.id IS NOT NULL AS found, k.title
FROM r LEFT JOIN k ON k.op = r.op AND k.id = r.target_id
