WITH
{list_params},
ranked AS (
  SELECT 'name' AS sort, id, row_number() OVER (ORDER BY full_name, id) AS position FROM users
  UNION ALL SELECT 'role', id, row_number() OVER (ORDER BY role NULLS LAST, id) FROM users
  UNION ALL SELECT 'rating', id, row_number() OVER (ORDER BY rating DESC NULLS FIRST, id) FROM users
  UNION ALL SELECT 'id', id, row_number() OVER (ORDER BY id) FROM users)
SELECT p.seq, CAST(k.position AS INTEGER) AS position, k.id AS user_id
FROM params p JOIN ranked k ON k.sort = p.sort
WHERE p.op = 'list_users' AND k.position > p."offset" AND k.position <= p."offset" + p."limit"
