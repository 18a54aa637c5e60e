WITH p AS (SELECT tg_user_id, count(DISTINCT update_id) AS updates FROM bot_updates GROUP BY tg_user_id)
SELECT p.tg_user_id, u.id AS user_id, p.updates FROM p LEFT JOIN users u ON u.telegram_id = p.tg_user_id
