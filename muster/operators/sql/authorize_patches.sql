WITH r AS (SELECT seq, any_value(actor_id) AS actor_id, any_value(actor_role) AS actor_role,
             any_value(target_id) AS target_id FROM requests WHERE op = 'patch_user' GROUP BY seq)
SELECT seq, actor_id, target_id,
  CASE WHEN actor_id IS NULL THEN 'UNAUTHORIZED'
       WHEN actor_role = 'Админ' OR actor_id = target_id THEN 'ALLOWED' ELSE 'FORBIDDEN' END AS decision
FROM r
