WITH d AS (SELECT DISTINCT * FROM airliner_position),
l AS (SELECT airliner_id, time, max(received_at) AS r FROM d GROUP BY airliner_id, time),
w AS (SELECT d.* FROM d JOIN l ON d.airliner_id = l.airliner_id AND d.time = l.time AND d.received_at = l.r),
n AS (SELECT airliner_id, time, count(*) AS c FROM w GROUP BY airliner_id, time),
r AS (SELECT w.* FROM w JOIN n USING (airliner_id, time)
WHERE n.c = 1
  AND w.status IN ('in_flight', 'ready_for_takeoff', 'ready_to_land', 'faulty', 'to_be_checked_by_a_mechanic',
                   'waiting_to_be_checked_by_a_mechanic')
  AND w.latitude BETWEEN -90 AND 90 AND w.longitude BETWEEN -180 AND 180
  AND (w.altitude IS NULL OR w.altitude < 20000)
  AND w.airliner_id IN (SELECT airliner_id FROM airliner)),
m AS (
  SELECT *, CASE WHEN lag(status) OVER w = status THEN 0 ELSE 1 END AS is_start
  FROM r WINDOW w AS (PARTITION BY airliner_id ORDER BY time)),
s AS (SELECT airliner_id, status, time AS started_at FROM m WHERE is_start = 1),
nights AS (
  SELECT unnest(generate_series(date_trunc('day', min(time)) + INTERVAL 1 DAY, date_trunc('day', max(time)), INTERVAL 1 DAY)) AS as_of FROM r),
state AS (
  SELECT as_of, airliner_id, max(started_at) AS started_at, max_by(status, started_at) AS status
  FROM nights JOIN s ON started_at <= as_of GROUP BY as_of, airliner_id),
waits AS (SELECT *, status = 'waiting_to_be_checked_by_a_mechanic' AS waits FROM state)
SELECT as_of::TIMESTAMP AS as_of, count(*) FILTER (waits) AS waiting,
       count(*) FILTER (waits AND as_of - started_at > INTERVAL 12 HOURS) AS long_waits,
       count(*) FILTER (status = 'to_be_checked_by_a_mechanic') AS in_check, count(*) FILTER (status = 'faulty') AS faulty,
       (max(epoch_us(as_of) - epoch_us(started_at)) FILTER (waits) // 1000000)::BIGINT AS longest_wait_s
FROM nights LEFT JOIN waits USING (as_of) GROUP BY as_of
