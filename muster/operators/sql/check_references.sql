SELECT 'news.created_by' AS fk, CAST(id AS VARCHAR) AS child_key, created_by AS missing FROM news WHERE created_by NOT IN (SELECT id FROM users)
UNION ALL SELECT 'user_achievements.user_id', user_id || ',' || achievement_id, user_id FROM user_achievements WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'user_achievements.awarded_by', user_id || ',' || achievement_id, awarded_by FROM user_achievements WHERE awarded_by NOT IN (SELECT id FROM users)
UNION ALL SELECT 'user_achievements.achievement_id', user_id || ',' || achievement_id, achievement_id FROM user_achievements WHERE achievement_id NOT IN (SELECT id FROM achievements)
UNION ALL SELECT 'club_events.created_by', CAST(id AS VARCHAR), created_by FROM club_events WHERE created_by NOT IN (SELECT id FROM users)
UNION ALL SELECT 'user_events.user_id', user_id || ',' || event_id, user_id FROM user_events WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'user_events.event_id', user_id || ',' || event_id, event_id FROM user_events WHERE event_id NOT IN (SELECT id FROM club_events)
UNION ALL SELECT 'notifications.user_id', CAST(id AS VARCHAR), user_id FROM notifications WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'notifications.event_id', CAST(id AS VARCHAR), event_id FROM notifications WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT id FROM club_events)
