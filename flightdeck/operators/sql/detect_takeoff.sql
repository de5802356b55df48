WITH tl AS (SELECT fa.flight_id, min(fa.airstrip_id) AS strip
            FROM flight_airstrip fa JOIN airstrip s USING (airstrip_id)
            WHERE fa.usage_type = 'takeoff' GROUP BY fa.flight_id),
ctx AS (
  SELECT * FROM (
    SELECT f.airliner_id, f.flight_id, tl.strip, ap.altitude AS origin_altitude,
           row_number() OVER (PARTITION BY f.airliner_id ORDER BY f.scheduled_departure_time DESC, f.flight_id DESC) AS rn
    FROM flight f JOIN tl USING (flight_id) JOIN airstrip s ON s.airstrip_id = tl.strip
    LEFT JOIN airport ap ON ap.airport_id = s.airport_id
    WHERE f.actual_arrival_time IS NULL) WHERE rn = 1),
j AS (
  SELECT p.airliner_id, p.time, p.received_at, p.status AS reported_status, c.flight_id, c.strip,
         coalesce(p.status = 'ready_for_takeoff' AND p.velocity > 400 AND p.altitude IS NOT NULL
                  AND p.altitude::INT - c.origin_altitude::INT >= 100, false) AS fires
  FROM airliner_position p LEFT JOIN ctx c USING (airliner_id))
SELECT airliner_id, time, received_at, reported_status,
       CASE WHEN fires THEN 'in_flight' ELSE reported_status END AS status,
       CASE WHEN fires THEN flight_id END AS flight_id,
       CASE WHEN fires THEN strip END AS airstrip_id
FROM j
