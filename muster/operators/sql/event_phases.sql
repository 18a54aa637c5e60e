WITH ev AS (SELECT id, event_date, coalesce(start_time, 0) AS s, coalesce(end_time, 86399000000) AS e
            FROM club_events)
SELECT id,
  event_date < DATE '2024-01-15' OR (event_date = DATE '2024-01-15' AND e < 43200000000) AS past,
  event_date = DATE '2024-01-15' AND s <= 43200000000 AND e >= 43200000000 AS ongoing,
  event_date > DATE '2024-01-15' OR (event_date = DATE '2024-01-15' AND s > 43200000000) AS upcoming,
  event_date > DATE '2024-01-15' OR (event_date = DATE '2024-01-15' AND e > 43200000000) AS open
FROM ev
