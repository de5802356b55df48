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
f AS (SELECT DISTINCT * FROM flight WHERE actual_arrival_time > actual_departure_time),
e AS (
  SELECT flight_id, min(CASE WHEN usage_type = 'takeoff' THEN airstrip_id END) AS t_strip,
         min(CASE WHEN usage_type = 'landing' THEN airstrip_id END) AS l_strip
  FROM flight_airstrip JOIN airstrip USING (airstrip_id) GROUP BY flight_id),
k AS (
  SELECT f.flight_id, r.time, r.altitude, r.latitude AS lat, r.longitude AS lon, lag(r.time) OVER w AS time0,
         lag(r.latitude) OVER w AS lat0, lag(r.longitude) OVER w AS lon0
  FROM f JOIN r ON r.airliner_id = f.airliner_id AND r.time BETWEEN f.actual_departure_time AND f.actual_arrival_time
  WINDOW w AS (PARTITION BY f.flight_id ORDER BY r.time)),
t AS (
  SELECT flight_id, count(*) AS reports, max(altitude) AS max_altitude, max(epoch_us(time) - epoch_us(time0)) // 1000000 AS gap,
         sum(12742 * asin(sqrt(sin(radians(lat - lat0) / 2) ** 2
             + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2))) AS km
  FROM k GROUP BY flight_id)
SELECT f.flight_id, f.airliner_id, coalesce(t.reports, 0)::BIGINT AS reports, coalesce(t.km, 0)::DOUBLE AS track_km,
       12742 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS direct_km,
       t.max_altitude, t.gap::BIGINT AS longest_gap_s
FROM f LEFT JOIN t USING (flight_id) LEFT JOIN e USING (flight_id)
LEFT JOIN airstrip x ON x.airstrip_id = e.t_strip LEFT JOIN airport a ON a.airport_id = x.airport_id
LEFT JOIN airstrip y ON y.airstrip_id = e.l_strip LEFT JOIN airport b ON b.airport_id = y.airport_id
