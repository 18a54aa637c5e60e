WITH
{list_params},
ranked AS (SELECT *, row_number() OVER (ORDER BY id) AS position FROM achievements)
SELECT p.seq, CAST(k.position AS INTEGER) AS position, k.id AS achievement_id, k.achivements_name, k.icon_name,
  k.description, k.condition_type, k.condition_value
FROM params p JOIN ranked k ON TRUE
WHERE p.op = 'list_achievements' AND k.position > p."offset" AND k.position <= p."offset" + p."limit"
