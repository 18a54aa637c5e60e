WITH
{list_params},
ranked AS (SELECT ua.user_id, a.id AS achievement_id, a.achivements_name, a.icon_name, a.description,
    a.condition_type, a.condition_value,
    row_number() OVER (PARTITION BY ua.user_id ORDER BY ua.awarded_at DESC NULLS FIRST, a.id) AS position
  FROM user_achievements ua JOIN achievements a ON a.id = ua.achievement_id)
SELECT p.seq, CAST(k.position AS INTEGER) AS position, k.achievement_id, k.achivements_name, k.icon_name,
  k.description, k.condition_type, k.condition_value
FROM params p JOIN ranked k ON k.user_id = p.user_id
WHERE p.op = 'list_user_achievements' AND k.position > p."offset" AND k.position <= p."offset" + p."limit"
