WITH
{seat_allocation},
g AS (SELECT event_id, count(*) AS granted FROM alloc WHERE status = 'SUCCESS' GROUP BY event_id)
SELECT e.id,
  CASE WHEN coalesce(g.granted, 0) > 0 THEN CAST(coalesce(e.participants_current, 0) + g.granted AS INTEGER)
       ELSE e.participants_current END AS participants_current,
  CAST(coalesce(g.granted, 0) AS BIGINT) AS granted
FROM club_events e LEFT JOIN g ON g.event_id = e.id
