WITH s AS (
  SELECT airliner_id, time, status FROM (
    SELECT *, row_number() OVER (PARTITION BY airliner_id, time ORDER BY received_at DESC) AS rn
    FROM airliner_position) WHERE rn = 1),
m AS (
  SELECT *, CASE WHEN lag(status) OVER w IS NOT DISTINCT FROM status
                  AND lag(time) OVER w IS NOT NULL THEN 0 ELSE 1 END AS is_start
  FROM s WINDOW w AS (PARTITION BY airliner_id ORDER BY time)),
g AS (SELECT *, sum(is_start) OVER (PARTITION BY airliner_id ORDER BY time) AS run_no FROM m),
ep AS (SELECT airliner_id, run_no, any_value(status) AS status, min(time) AS started_at FROM g GROUP BY airliner_id, run_no),
n AS (
  SELECT *, lead(status) OVER w AS s1, lead(started_at) OVER w AS t1, lead(status, 2) OVER w AS s2, lead(started_at, 2) OVER w AS t2
  FROM ep WINDOW w AS (PARTITION BY airliner_id ORDER BY started_at)),
c AS (
  SELECT *, s1 IS NOT DISTINCT FROM 'to_be_checked_by_a_mechanic' AS checked,
         checked AND coalesce(s2 IN ('ready_for_takeoff', 'faulty'), false) AS ended
  FROM n WHERE status = 'waiting_to_be_checked_by_a_mechanic')
SELECT airliner_id, started_at AS waiting_since,
       ((epoch_us(coalesce(t1, (SELECT max(time) FROM airliner_position))) - epoch_us(started_at)) // 1000000)::BIGINT AS waited_s,
       CASE WHEN checked THEN t1 END AS check_started_at, CASE WHEN ended THEN s2 END AS outcome,
       CASE WHEN ended THEN t2 END AS outcome_at,
       (SELECT max_by(f.flight_id, (f.actual_arrival_time, f.flight_id)) FROM flight f
        WHERE f.airliner_id = c.airliner_id AND f.actual_arrival_time <= c.started_at) AS flight_id
FROM c
