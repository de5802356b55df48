WITH s AS (
  SELECT airliner_id, time, status FROM (
    SELECT *, row_number() OVER (PARTITION BY airliner_id, time ORDER BY received_at DESC) AS rn
    FROM airliner_position) WHERE rn = 1),
m AS (
  SELECT *, CASE WHEN lag(status) OVER w IS NOT DISTINCT FROM status
                  AND lag(time) OVER w IS NOT NULL THEN 0 ELSE 1 END AS is_start
  FROM s WINDOW w AS (PARTITION BY airliner_id ORDER BY time)),
g AS (SELECT *, sum(is_start) OVER (PARTITION BY airliner_id ORDER BY time) AS run_no FROM m),
ep AS (SELECT airliner_id, run_no, any_value(status) AS status, min(time) AS started_at, max(time) AS last_seen_at
       FROM g GROUP BY airliner_id, run_no),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airliner_id ORDER BY run_no DESC) AS rn FROM ep)
        WHERE rn = 1 AND status = 'waiting_to_be_checked_by_a_mechanic'
          AND last_seen_at > started_at + INTERVAL 12 HOUR),
fl AS (
  SELECT c.airliner_id, f.flight_id,
         row_number() OVER (PARTITION BY c.airliner_id ORDER BY f.actual_arrival_time DESC, f.flight_id DESC) AS rn
  FROM cur c JOIN flight f ON f.airliner_id = c.airliner_id AND f.actual_arrival_time <= c.started_at)
SELECT c.airliner_id, c.started_at AS status_fixation_time, fl.flight_id
FROM cur c LEFT JOIN fl ON fl.airliner_id = c.airliner_id AND fl.rn = 1
