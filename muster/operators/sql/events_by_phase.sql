WITH
{list_params},
ranked AS (SELECT filter, event_id,
  row_number() OVER (PARTITION BY filter ORDER BY event_date, start_time NULLS LAST, event_id) AS position FROM phased)
SELECT p.seq, CAST(k.position AS INTEGER) AS position, k.event_id
FROM params p JOIN ranked k ON k.filter = p.filter
WHERE p.op = 'list_events' AND p.error IS NULL
  AND k.position > p."offset" AND k.position <= p."offset" + p."limit"
