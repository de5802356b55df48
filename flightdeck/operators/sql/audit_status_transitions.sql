WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airliner_id, time ORDER BY received_at DESC) AS rn FROM airliner_position) WHERE rn = 1),
p AS (SELECT airliner_id, time, status, lag(status) OVER w AS previous_status, lag(time) OVER w AS ptime
      FROM s WINDOW w AS (PARTITION BY airliner_id ORDER BY time))
SELECT airliner_id, time, previous_status, status FROM p
WHERE ptime IS NOT NULL AND previous_status IS DISTINCT FROM status
  AND (previous_status, status) NOT IN (
    ('ready_for_takeoff', 'in_flight'), ('in_flight', 'ready_to_land'),
    ('ready_to_land', 'waiting_to_be_checked_by_a_mechanic'),
    ('waiting_to_be_checked_by_a_mechanic', 'to_be_checked_by_a_mechanic'),
    ('to_be_checked_by_a_mechanic', 'ready_for_takeoff'), ('to_be_checked_by_a_mechanic', 'faulty'),
    ('faulty', 'to_be_checked_by_a_mechanic'))
