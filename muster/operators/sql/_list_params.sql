-- Listing parameters of every listing request (shared prefix, not a query).
r AS (SELECT seq, any_value(op) AS op, any_value(target_id) AS target_id, any_value(body) AS body
      FROM requests
      WHERE op IN ('list_user_events', 'list_events', 'list_user_achievements', 'list_achievements', 'list_users')
      GROUP BY seq),
b AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM r),
t AS (SELECT *, j->>'page' AS page_t, j->>'limit' AS limit_t, j->>'filter' AS filter_t, j->>'sort' AS sort_t FROM b),
lp AS (
  SELECT seq, op,
    CASE WHEN op IN ('list_user_events', 'list_user_achievements') THEN target_id END AS user_id,
    CASE WHEN regexp_full_match(page_t, '[+-]?[0-9]+') AND TRY_CAST(page_t AS INTEGER) >= 1
         THEN TRY_CAST(page_t AS INTEGER) ELSE 1 END AS page,
    LEAST(CASE WHEN regexp_full_match(limit_t, '[+-]?[0-9]+') AND TRY_CAST(limit_t AS INTEGER) >= 1
         THEN TRY_CAST(limit_t AS INTEGER) ELSE 20 END, 100) AS "limit",
    CASE WHEN op IN ('list_user_events', 'list_events') THEN
      coalesce(nullif(lower(regexp_replace(filter_t,
        '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
        '', 'g')), ''), 'all') END AS filter,
    CASE WHEN op = 'list_users' THEN
      CASE WHEN sort_t IS NULL OR sort_t = '' THEN 'name' WHEN sort_t IN ('name', 'role', 'rating') THEN sort_t ELSE 'id' END
    END AS sort
  FROM t),
params AS (
  SELECT seq, op, user_id, page, "limit", CAST(page - 1 AS BIGINT) * "limit" AS "offset", filter, sort,
    CASE WHEN filter IS NOT NULL AND filter NOT IN ('all', 'past', 'ongoing', 'upcoming') THEN 'BAD_FILTER' END AS error
  FROM lp),
-- Phases at 2024-01-15 12:00 local time.
ev AS (SELECT id AS event_id, event_date, start_time, end_time,
         coalesce(start_time, 0) AS s, coalesce(end_time, 86399000000) AS e FROM club_events),
phased AS (
  SELECT event_id, event_date, start_time, 'all' AS filter FROM ev
  UNION ALL SELECT event_id, event_date, start_time, 'past' FROM ev
    WHERE event_date < DATE '2024-01-15' OR (event_date = DATE '2024-01-15' AND e < 43200000000)
  UNION ALL SELECT event_id, event_date, start_time, 'ongoing' FROM ev
    WHERE event_date = DATE '2024-01-15' AND s <= 43200000000 AND e >= 43200000000
  UNION ALL SELECT event_id, event_date, start_time, 'upcoming' FROM ev
    WHERE event_date > DATE '2024-01-15' OR (event_date = DATE '2024-01-15' AND s > 43200000000))
