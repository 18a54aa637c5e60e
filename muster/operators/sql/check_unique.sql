SELECT 'users.id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*) AS copies FROM users GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'users.telegram', telegram, count(*) FROM users WHERE telegram IS NOT NULL GROUP BY telegram HAVING count(*) > 1
UNION ALL SELECT 'users.telegram_id', CAST(telegram_id AS VARCHAR), count(*) FROM users WHERE telegram_id IS NOT NULL GROUP BY telegram_id HAVING count(*) > 1
UNION ALL SELECT 'club_events.id', CAST(id AS VARCHAR), count(*) FROM club_events GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'achievements.id', CAST(id AS VARCHAR), count(*) FROM achievements GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'news.id', CAST(id AS VARCHAR), count(*) FROM news GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'notifications.id', CAST(id AS VARCHAR), count(*) FROM notifications GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'subscriptions.tg_user_id', CAST(tg_user_id AS VARCHAR), count(*) FROM subscriptions GROUP BY tg_user_id HAVING count(*) > 1
UNION ALL SELECT 'user_events.(user_id,event_id)', user_id || ',' || event_id, count(*) FROM user_events GROUP BY user_id, event_id HAVING count(*) > 1
UNION ALL SELECT 'user_achievements.(user_id,achievement_id)', user_id || ',' || achievement_id, count(*) FROM user_achievements GROUP BY user_id, achievement_id HAVING count(*) > 1
