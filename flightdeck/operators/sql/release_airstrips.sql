WITH tl AS (SELECT fa.flight_id, min(fa.airstrip_id) AS strip
            FROM flight_airstrip fa JOIN airstrip s USING (airstrip_id)
            WHERE fa.usage_type = 'takeoff' GROUP BY fa.flight_id),
tctx AS (
  SELECT * FROM (
    SELECT f.airliner_id, f.flight_id, tl.strip, ap.altitude AS origin_altitude,
           row_number() OVER (PARTITION BY f.airliner_id ORDER BY f.scheduled_departure_time DESC, f.flight_id DESC) AS rn
    FROM flight f JOIN tl USING (flight_id) JOIN airstrip s ON s.airstrip_id = tl.strip
    LEFT JOIN airport ap ON ap.airport_id = s.airport_id
    WHERE f.actual_arrival_time IS NULL) WHERE rn = 1),
ll AS (SELECT flight_id, min(airstrip_id) AS strip FROM flight_airstrip
       WHERE usage_type = 'landing' GROUP BY flight_id),
lctx AS (
  SELECT * FROM (
    SELECT f.airliner_id, f.flight_id, ll.strip,
           row_number() OVER (PARTITION BY f.airliner_id ORDER BY f.scheduled_arrival_time DESC, f.flight_id DESC) AS rn
    FROM flight f JOIN ll USING (flight_id) WHERE f.actual_arrival_time IS NULL) WHERE rn = 1),
takeoffs AS (
  SELECT p.time, c.flight_id, c.strip FROM airliner_position p JOIN tctx c USING (airliner_id)
  WHERE p.status = 'ready_for_takeoff' AND p.velocity > 400 AND p.altitude IS NOT NULL
    AND p.altitude::INT - c.origin_altitude::INT >= 100),
landings AS (
  SELECT p.time, c.flight_id, c.strip FROM airliner_position p LEFT JOIN lctx c USING (airliner_id)
  WHERE p.status = 'ready_to_land' AND p.velocity < 10),
released AS (SELECT strip FROM takeoffs UNION SELECT strip FROM landings)
SELECT s.airstrip_id, s.airport_id,
       CASE WHEN s.airstrip_id IN (SELECT strip FROM released WHERE strip IS NOT NULL) THEN 'free'
            ELSE s.current_status END AS current_status,
       s.latitude, s.longitude, s.length, s.direction
FROM airstrip s
