WITH
{list_params},
regs AS (SELECT ue.user_id, ph.* FROM user_events ue JOIN phased ph ON ph.event_id = ue.event_id),
ranked AS (SELECT user_id, filter, event_id,
  row_number() OVER (PARTITION BY user_id, filter ORDER BY event_date, start_time NULLS LAST, event_id) AS position
  FROM regs)
SELECT p.seq, CAST(k.position AS INTEGER) AS position, k.event_id
FROM params p JOIN ranked k ON k.filter = p.filter AND k.user_id = p.user_id
WHERE p.op = 'list_user_events' AND p.error IS NULL
  AND k.position > p."offset" AND k.position <= p."offset" + p."limit"
