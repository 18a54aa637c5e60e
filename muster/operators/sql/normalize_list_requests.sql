WITH
{list_params}
SELECT seq, op, user_id, page, "limit", "offset", filter, sort, error FROM params
