WITH ch AS (SELECT update_id, any_value(tg_user_id) AS tg_user_id, any_value(kind) = 'notify_yes' AS enabled
            FROM bot_updates WHERE kind IN ('notify_yes', 'notify_no') GROUP BY update_id),
last AS (SELECT tg_user_id, arg_max(enabled, update_id) AS choice FROM ch GROUP BY tg_user_id),
m AS (SELECT coalesce(s.tg_user_id, l.tg_user_id) AS tg_user_id, coalesce(s.notify_enabled, false) AS stored,
        s.tg_user_id IS NOT NULL AS known, l.choice
      FROM subscriptions s FULL OUTER JOIN last l ON l.tg_user_id = s.tg_user_id)
SELECT tg_user_id, coalesce(choice, stored) AS notify_enabled,
  NOT known OR coalesce(choice, stored) <> stored AS changed
FROM m
