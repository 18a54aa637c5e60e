WITH r AS (SELECT seq, any_value(received_at) AS ts, any_value(body) AS body FROM requests WHERE op = 'exchange_code' GROUP BY seq),
c AS (SELECT seq, ts, CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.code') = 'VARCHAR' THEN body->>'code' END) END AS code FROM r),
issues AS (SELECT code, issued_at, max(user_id) AS user_id FROM login_codes GROUP BY code, issued_at),
m AS (SELECT c.seq, c.code, c.ts, i.issued_at, i.user_id FROM c ASOF LEFT JOIN issues i ON i.code = c.code AND c.ts >= i.issued_at),
v AS (SELECT *, coalesce(issued_at IS NOT NULL AND ts < issued_at + INTERVAL 5 MINUTE, false) AS in_time FROM m),
f AS (SELECT *, in_time AND seq = min(seq) OVER (PARTITION BY code, issued_at, user_id, in_time) AS accepted FROM v)
SELECT seq, code, CASE WHEN accepted THEN 'ACCEPTED' ELSE 'REJECTED' END AS outcome, CASE WHEN accepted THEN user_id END AS user_id FROM f
