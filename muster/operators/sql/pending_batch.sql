SELECT CAST(row_number() OVER (ORDER BY created_at, id) AS INTEGER) AS position, id, created_at
FROM notifications WHERE status = 'pending'
ORDER BY created_at, id LIMIT 10
