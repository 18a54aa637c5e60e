-- Seat allocation at 2024-01-15 12:00 local time (shared prefix, not a query).
regs AS (SELECT seq, any_value(actor_id) AS user_id, any_value(target_id) AS event_id
         FROM requests WHERE op = 'register' GROUP BY seq),
ev AS (SELECT id, participants_limit AS lim, coalesce(participants_current, 0) AS cur,
         event_date > DATE '2024-01-15'
           OR (event_date = DATE '2024-01-15' AND coalesce(end_time, 86399000000) > 43200000000) AS open
       FROM club_events),
x AS (SELECT r.*, e.id IS NOT NULL AS has_event, e.open, e.lim, e.cur, u.id IS NOT NULL AS has_user,
        ue.user_id IS NOT NULL AS registered,
        r.seq = min(r.seq) OVER (PARTITION BY r.user_id, r.event_id) AS first_of_pair
      FROM regs r
      LEFT JOIN ev e ON e.id = r.event_id
      LEFT JOIN users u ON u.id = r.user_id
      LEFT JOIN (SELECT DISTINCT user_id, event_id FROM user_events) ue
        ON ue.user_id = r.user_id AND ue.event_id = r.event_id),
c AS (SELECT *, (user_id IS NOT NULL AND coalesce(open, false) AND has_user AND NOT registered AND first_of_pair) AS cand
      FROM x),
tk AS (SELECT *, coalesce(sum(CASE WHEN cand THEN 1 ELSE 0 END) OVER (
          PARTITION BY event_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken
       FROM c),
alloc AS (SELECT seq, user_id, event_id,
  CASE WHEN user_id IS NULL THEN 'UNAUTHORIZED'
       WHEN NOT has_event THEN 'NOT_FOUND'
       WHEN NOT open THEN 'REGISTRATION_CLOSED'
       WHEN NOT coalesce(cur + taken < lim, false) THEN 'NO_VACANCY'
       WHEN NOT has_user THEN 'FK_VIOLATION'
       WHEN cand THEN 'SUCCESS'
       ELSE 'ALREADY_REGISTERED' END AS status
  FROM tk)
