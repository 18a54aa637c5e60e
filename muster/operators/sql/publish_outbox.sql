SELECT id, CAST(ceil(row_number() OVER (ORDER BY created_at, id) / 10.0) AS BIGINT) AS batch_no
FROM notifications WHERE status = 'pending'
