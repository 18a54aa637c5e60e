WITH r AS (SELECT seq, any_value(target_id) AS target_id FROM requests WHERE op = 'delete_achievement' GROUP BY seq),
x AS (SELECT r.*, a.id IS NOT NULL AS found,
        EXISTS (SELECT 1 FROM user_achievements ua WHERE ua.achievement_id = r.target_id) AS awarded,
        r.seq = min(r.seq) OVER (PARTITION BY r.target_id) AS first
      FROM r LEFT JOIN achievements a ON a.id = r.target_id)
SELECT seq, target_id AS achievement_id,
  CASE WHEN NOT found THEN 'NOT_FOUND' WHEN awarded THEN 'FK_RESTRICT' WHEN first THEN 'DELETED' ELSE 'NOT_FOUND' END AS outcome
FROM x
