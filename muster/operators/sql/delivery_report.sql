SELECT CAST(timezone('Europe/Moscow', created_at::TIMESTAMPTZ) AS DATE) AS created_day, notification_type,
       count(*) AS total,
       count(*) FILTER (status = 'pending') AS pending, count(*) FILTER (status = 'queued') AS queued,
       count(*) FILTER (status = 'sent') AS sent, count(*) FILTER (status = 'failed') AS failed,
       CAST(sum(retry_count) AS BIGINT) AS failures,
       avg((epoch_us(sent_at) - epoch_us(created_at)) / 1e6) FILTER (status = 'sent') AS mean_seconds
FROM notifications GROUP BY ALL
