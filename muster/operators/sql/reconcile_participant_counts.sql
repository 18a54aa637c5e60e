WITH a AS (SELECT event_id, count(*) AS actual FROM user_events GROUP BY event_id),
x AS (SELECT e.id AS event_id, e.participants_current AS stored, CAST(coalesce(a.actual, 0) AS BIGINT) AS actual,
        e.participants_limit
      FROM club_events e LEFT JOIN a ON a.event_id = e.id)
SELECT event_id, stored, actual, participants_limit,
  CASE WHEN stored IS NULL THEN 'NULL_COUNTER' WHEN stored <> actual THEN 'MISMATCH' ELSE 'OVER_LIMIT' END AS reason
FROM x
WHERE stored IS NULL OR stored <> actual OR (participants_limit IS NOT NULL AND stored > participants_limit)
