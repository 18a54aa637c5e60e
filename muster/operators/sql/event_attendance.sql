WITH
{seat_allocation},
asked AS (SELECT seq, any_value(received_at) AS received_at FROM requests WHERE op = 'register' GROUP BY seq),
days AS (SELECT event_id, CAST(timezone('Europe/Moscow', received_at::TIMESTAMPTZ) AS DATE) AS registration_day,
                count(*) AS registrations
         FROM alloc JOIN asked USING (seq) WHERE status = 'SUCCESS' GROUP BY ALL),
stored AS (SELECT event_id, count(*) AS n FROM user_events GROUP BY event_id),
steps AS (SELECT event_id, registration_day, registrations FROM days
          UNION ALL SELECT DISTINCT id, CAST(NULL AS DATE), 0 FROM club_events),
running AS (SELECT *, sum(registrations) OVER (PARTITION BY event_id ORDER BY registration_day NULLS FIRST) AS granted FROM steps)
SELECT e.id AS event_id, r.registration_day,
       CASE WHEN r.registration_day IS NULL THEN coalesce(s.n, 0) ELSE r.registrations END AS registrations,
       coalesce(s.n, 0) + r.granted AS registered, coalesce(e.participants_current, 0) + r.granted AS counter,
       e.participants_limit
FROM club_events e JOIN running r ON r.event_id = e.id LEFT JOIN stored s ON s.event_id = e.id
