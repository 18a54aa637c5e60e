WITH
{seat_allocation}
SELECT seq, user_id, event_id, status, status = 'SUCCESS' AS added FROM alloc
