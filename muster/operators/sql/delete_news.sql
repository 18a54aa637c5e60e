WITH r AS (SELECT seq, any_value(target_id) AS target_id FROM requests WHERE op = 'delete_news' GROUP BY seq),
x AS (SELECT r.*, n.id IS NOT NULL AS found, r.seq = min(r.seq) OVER (PARTITION BY r.target_id) AS first
      FROM r LEFT JOIN news n ON n.id = r.target_id)
SELECT seq, target_id AS news_id, CASE WHEN found AND first THEN 'DELETED' ELSE 'NOT_FOUND' END AS outcome FROM x
