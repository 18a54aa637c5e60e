SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position, id, title, short_description,
  full_description, news_date, created_at, created_by
FROM news
