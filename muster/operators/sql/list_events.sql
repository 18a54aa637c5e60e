SELECT 'id' AS order_by, row_number() OVER (ORDER BY id) AS position, id AS event_id FROM club_events
UNION ALL SELECT 'date', row_number() OVER (ORDER BY event_date, id), id FROM club_events
UNION ALL SELECT 'title', row_number() OVER (ORDER BY title NULLS LAST, id), id FROM club_events
