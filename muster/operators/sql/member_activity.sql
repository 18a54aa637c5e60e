SELECT id AS user_id,
       (SELECT count(*) FROM user_events e WHERE e.user_id = u.id) AS registrations,
       (SELECT count(*) FROM user_achievements a WHERE a.user_id = u.id) AS badges,
       (SELECT count(*) FROM notifications n WHERE n.user_id = u.id) AS notifications
FROM users u
