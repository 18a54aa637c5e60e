SELECT id, strftime(event_date, '%d.%m.%Y') AS event_date,
  coalesce(lpad(CAST(start_time // 3600000000 AS VARCHAR), 2, '0') || ':' || lpad(CAST((start_time // 60000000) % 60 AS VARCHAR), 2, '0'), '') AS start_time,
  coalesce(lpad(CAST(end_time // 3600000000 AS VARCHAR), 2, '0') || ':' || lpad(CAST((end_time // 60000000) % 60 AS VARCHAR), 2, '0'), '') AS end_time,
  coalesce(title, '') AS title, coalesce(audience, '') AS audience, coalesce(weight, 0) AS weight,
  coalesce(participants_limit, 0) AS participants_limit, coalesce(participants_current, 0) AS participants_current,
  created_by
FROM club_events
