WITH r AS (SELECT seq, any_value(actor_id) AS actor_id, any_value(body) AS body FROM requests WHERE op = 'award' GROUP BY seq),
j AS (SELECT seq, actor_id, CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT' THEN body END) END AS j FROM r),
v AS (SELECT seq, actor_id, j IS NOT NULL AS ok,
        CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'user_id' AS BIGINT) END AS user_id,
        CASE WHEN json_type(j, '$.achievement_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'achievement_id' AS BIGINT) END AS achievement_id
      FROM j),
c AS (SELECT v.*,
        CASE WHEN actor_id IS NULL THEN 'UNAUTHORIZED'
             WHEN NOT ok OR user_id IS NULL OR achievement_id IS NULL THEN 'MALFORMED'
             WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = v.user_id)
               OR NOT EXISTS (SELECT 1 FROM achievements a WHERE a.id = v.achievement_id)
               OR NOT EXISTS (SELECT 1 FROM users u WHERE u.id = v.actor_id) THEN 'FK_VIOLATION'
             WHEN EXISTS (SELECT 1 FROM user_achievements ua WHERE ua.user_id = v.user_id AND ua.achievement_id = v.achievement_id)
               THEN 'ALREADY_AWARDED' END AS pre
      FROM v),
f AS (SELECT *, CASE WHEN pre IS NULL THEN seq = min(seq) OVER (PARTITION BY user_id, achievement_id, pre IS NULL) END AS first FROM c)
SELECT seq, user_id, achievement_id, coalesce(pre, CASE WHEN first THEN 'AWARDED' ELSE 'ALREADY_AWARDED' END) AS outcome FROM f
