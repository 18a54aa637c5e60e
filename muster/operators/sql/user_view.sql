SELECT id, full_name, gender, direction_vector, study_group, coalesce(rating, 0) AS rating,
  coalesce(visited_events_count, 0) AS visited_events_count, phone_number, telegram, avatar_url, join_date,
  coalesce(role, '') AS role
FROM users
