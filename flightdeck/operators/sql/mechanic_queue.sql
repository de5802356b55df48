WITH s AS (
  SELECT airliner_id, time, status FROM (
    SELECT *, row_number() OVER (PARTITION BY airliner_id, time ORDER BY received_at DESC) AS rn
    FROM airliner_position) WHERE rn = 1),
m AS (
  SELECT *, CASE WHEN lag(status) OVER w IS NOT DISTINCT FROM status
                  AND lag(time) OVER w IS NOT NULL THEN 0 ELSE 1 END AS is_start
  FROM s WINDOW w AS (PARTITION BY airliner_id ORDER BY time)),
g AS (SELECT *, sum(is_start) OVER (PARTITION BY airliner_id ORDER BY time) AS run_no FROM m),
ep AS (SELECT airliner_id, run_no, any_value(status) AS status, min(time) AS started_at
       FROM g GROUP BY airliner_id, run_no),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airliner_id ORDER BY run_no DESC) AS rn FROM ep)
        WHERE rn = 1)
SELECT airliner_id, status, started_at AS since,
       ((epoch_us((SELECT max(time) FROM airliner_position)) - epoch_us(started_at)) // 1000000)::BIGINT AS waited_s
FROM cur WHERE status IN ('waiting_to_be_checked_by_a_mechanic', 'to_be_checked_by_a_mechanic')
