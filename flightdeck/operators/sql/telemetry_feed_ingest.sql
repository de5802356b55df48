WITH d AS (SELECT DISTINCT * FROM airliner_position),
l AS (SELECT airliner_id, time, max(received_at) AS r FROM d GROUP BY airliner_id, time),
w AS (SELECT d.* FROM d JOIN l ON d.airliner_id = l.airliner_id AND d.time = l.time AND d.received_at = l.r),
n AS (SELECT airliner_id, time, count(*) AS c FROM w GROUP BY airliner_id, time)
SELECT w.* FROM w JOIN n USING (airliner_id, time)
WHERE n.c = 1
  AND w.status IN ('in_flight', 'ready_for_takeoff', 'ready_to_land', 'faulty', 'to_be_checked_by_a_mechanic',
                   'waiting_to_be_checked_by_a_mechanic')
  AND w.latitude BETWEEN -90 AND 90 AND w.longitude BETWEEN -180 AND 180
  AND (w.altitude IS NULL OR w.altitude < 20000)
  AND w.airliner_id IN (SELECT airliner_id FROM airliner)
