WITH r AS (SELECT seq, any_value(body) AS body FROM requests WHERE op = 'create_notification' GROUP BY seq),
j AS (SELECT seq, CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT' THEN body END) END AS j FROM r),
t AS (SELECT seq, j, json_type(j, '$.user_id') AS tu, json_type(j, '$.event_id') AS te,
        json_type(j, '$.notification_type') AS tt, json_type(j, '$.message_text') AS tm FROM j),
v AS (SELECT seq,
        CASE WHEN j IS NULL OR (tu IS NOT NULL AND tu <> 'NULL' AND tu NOT IN ('BIGINT', 'UBIGINT'))
                  OR (te IS NOT NULL AND te <> 'NULL' AND te NOT IN ('BIGINT', 'UBIGINT')) THEN 'MALFORMED'
             WHEN tu IS NULL OR tu = 'NULL' THEN 'NOT_NULL'
             WHEN tt IS NULL OR tt = 'NULL' THEN 'NOT_NULL'
             WHEN tm IS NULL OR tm = 'NULL' THEN 'NOT_NULL'
             WHEN length(j->>'notification_type') > 50 THEN 'TOO_LONG'
             WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = TRY_CAST(j->>'user_id' AS BIGINT)) THEN 'FK_VIOLATION'
             WHEN te IN ('BIGINT', 'UBIGINT') AND NOT EXISTS (SELECT 1 FROM club_events e WHERE e.id = TRY_CAST(j->>'event_id' AS BIGINT)) THEN 'FK_VIOLATION'
        END AS pre,
        CASE WHEN j IS NULL OR (tu IS NOT NULL AND tu <> 'NULL' AND tu NOT IN ('BIGINT', 'UBIGINT'))
                  OR (te IS NOT NULL AND te <> 'NULL' AND te NOT IN ('BIGINT', 'UBIGINT')) THEN NULL
             WHEN tu IS NULL OR tu = 'NULL' THEN 'user_id'
             WHEN tt IS NULL OR tt = 'NULL' THEN 'notification_type'
             WHEN tm IS NULL OR tm = 'NULL' THEN 'message_text'
             WHEN length(j->>'notification_type') > 50 THEN 'notification_type'
             WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = TRY_CAST(j->>'user_id' AS BIGINT)) THEN 'user_id'
             WHEN te IN ('BIGINT', 'UBIGINT') AND NOT EXISTS (SELECT 1 FROM club_events e WHERE e.id = TRY_CAST(j->>'event_id' AS BIGINT)) THEN 'event_id'
        END AS detail
      FROM t)
SELECT seq, coalesce(pre, 'CREATED') AS outcome, detail,
  CASE WHEN pre IS NULL THEN (SELECT max(id) FROM notifications) + row_number() OVER (PARTITION BY pre IS NULL ORDER BY seq) END AS notification_id
FROM v
