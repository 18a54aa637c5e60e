SELECT * FROM (
  SELECT 'users' AS table_name, id AS row_id, 'full_name' AS column_name, 'NOT_NULL' AS rule FROM users WHERE full_name IS NULL
  UNION ALL SELECT 'users', id, 'phone_number', 'NOT_NULL' FROM users WHERE phone_number IS NULL
  UNION ALL SELECT 'users', id, 'telegram', 'NOT_NULL' FROM users WHERE telegram IS NULL
  UNION ALL SELECT 'users', id, 'full_name', 'TOO_LONG' FROM users WHERE length(full_name) > 255
  UNION ALL SELECT 'users', id, 'gender', 'TOO_LONG' FROM users WHERE length(gender) > 50
  UNION ALL SELECT 'users', id, 'direction_vector', 'TOO_LONG' FROM users WHERE length(direction_vector) > 255
  UNION ALL SELECT 'users', id, 'study_group', 'TOO_LONG' FROM users WHERE length(study_group) > 100
  UNION ALL SELECT 'users', id, 'phone_number', 'TOO_LONG' FROM users WHERE length(phone_number) > 20
  UNION ALL SELECT 'users', id, 'telegram', 'TOO_LONG' FROM users WHERE length(telegram) > 100
  UNION ALL SELECT 'users', id, 'role', 'TOO_LONG' FROM users WHERE length(role) > 50
  UNION ALL SELECT 'club_events', id, 'event_date', 'NOT_NULL' FROM club_events WHERE event_date IS NULL
  UNION ALL SELECT 'club_events', id, 'created_by', 'NOT_NULL' FROM club_events WHERE created_by IS NULL
  UNION ALL SELECT 'club_events', id, 'audience', 'TOO_LONG' FROM club_events WHERE length(audience) > 150
  UNION ALL SELECT 'achievements', id, 'achivements_name', 'NOT_NULL' FROM achievements WHERE achivements_name IS NULL
  UNION ALL SELECT 'achievements', id, 'icon_name', 'NOT_NULL' FROM achievements WHERE icon_name IS NULL
  UNION ALL SELECT 'achievements', id, 'description', 'NOT_NULL' FROM achievements WHERE description IS NULL
  UNION ALL SELECT 'achievements', id, 'achivements_name', 'TOO_LONG' FROM achievements WHERE length(achivements_name) > 255
  UNION ALL SELECT 'achievements', id, 'icon_name', 'TOO_LONG' FROM achievements WHERE length(icon_name) > 255
  UNION ALL SELECT 'achievements', id, 'condition_type', 'TOO_LONG' FROM achievements WHERE length(condition_type) > 255
  UNION ALL SELECT 'news', id, 'title', 'NOT_NULL' FROM news WHERE title IS NULL
  UNION ALL SELECT 'news', id, 'short_description', 'NOT_NULL' FROM news WHERE short_description IS NULL
  UNION ALL SELECT 'news', id, 'full_description', 'NOT_NULL' FROM news WHERE full_description IS NULL
  UNION ALL SELECT 'news', id, 'created_by', 'NOT_NULL' FROM news WHERE created_by IS NULL
  UNION ALL SELECT 'news', id, 'title', 'TOO_LONG' FROM news WHERE length(title) > 255
  UNION ALL SELECT 'news', id, 'short_description', 'TOO_LONG' FROM news WHERE length(short_description) > 255
  UNION ALL SELECT 'notifications', id, 'user_id', 'NOT_NULL' FROM notifications WHERE user_id IS NULL
  UNION ALL SELECT 'notifications', id, 'notification_type', 'NOT_NULL' FROM notifications WHERE notification_type IS NULL
  UNION ALL SELECT 'notifications', id, 'message_text', 'NOT_NULL' FROM notifications WHERE message_text IS NULL
  UNION ALL SELECT 'notifications', id, 'status', 'NOT_NULL' FROM notifications WHERE status IS NULL
  UNION ALL SELECT 'notifications', id, 'retry_count', 'NOT_NULL' FROM notifications WHERE retry_count IS NULL
  UNION ALL SELECT 'notifications', id, 'created_at', 'NOT_NULL' FROM notifications WHERE created_at IS NULL
  UNION ALL SELECT 'notifications', id, 'notification_type', 'TOO_LONG' FROM notifications WHERE length(notification_type) > 50
  UNION ALL SELECT 'notifications', id, 'status', 'TOO_LONG' FROM notifications WHERE length(status) > 20
  UNION ALL SELECT 'notifications', id, 'status', 'CHECK' FROM notifications WHERE status NOT IN ('pending', 'queued', 'sent', 'failed')
  UNION ALL SELECT 'notifications', id, 'retry_count', 'CHECK' FROM notifications WHERE retry_count < 0
) v
