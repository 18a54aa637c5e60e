SELECT created_by, row_number() OVER (PARTITION BY created_by ORDER BY event_date DESC, id) AS position,
  id AS event_id
FROM club_events
