WITH open_f AS (
  SELECT * FROM (SELECT airliner_id, flight_id,
                        row_number() OVER (PARTITION BY airliner_id ORDER BY scheduled_departure_time DESC, flight_id DESC) AS rn
                 FROM flight WHERE actual_arrival_time IS NULL) WHERE rn = 1),
land AS (SELECT fa.flight_id, min(fa.airstrip_id) AS strip
         FROM flight_airstrip fa JOIN airstrip s USING (airstrip_id)
         WHERE fa.usage_type = 'landing' GROUP BY fa.flight_id),
dest AS (SELECT o.airliner_id, ap.latitude AS dlat, ap.longitude AS dlon
         FROM open_f o JOIN land l USING (flight_id) JOIN airstrip s ON s.airstrip_id = l.strip
         JOIN airport ap ON ap.airport_id = s.airport_id),
tl AS (SELECT fa.flight_id, min(fa.airstrip_id) AS strip
       FROM flight_airstrip fa JOIN airstrip s USING (airstrip_id)
       WHERE fa.usage_type = 'takeoff' GROUP BY fa.flight_id),
tctx AS (
  SELECT * FROM (
    SELECT f.airliner_id, ap.altitude AS origin_altitude,
           row_number() OVER (PARTITION BY f.airliner_id ORDER BY f.scheduled_departure_time DESC, f.flight_id DESC) AS rn
    FROM flight f JOIN tl USING (flight_id) JOIN airstrip s ON s.airstrip_id = tl.strip
    LEFT JOIN airport ap ON ap.airport_id = s.airport_id
    WHERE f.actual_arrival_time IS NULL) WHERE rn = 1),
s1 AS (
  SELECT p.*, CASE WHEN 2 * 6371.0 * atan2(sqrt(hv), sqrt(1 - hv)) <= 20 THEN 'ready_to_land' ELSE p.status END AS s1,
         t.origin_altitude
  FROM airliner_position p LEFT JOIN dest d USING (airliner_id) LEFT JOIN tctx t USING (airliner_id),
  LATERAL (SELECT pow(sin(radians(d.dlat::DOUBLE - p.latitude::DOUBLE) / 2), 2)
                  + cos(radians(p.latitude::DOUBLE)) * cos(radians(d.dlat::DOUBLE))
                    * pow(sin(radians(d.dlon::DOUBLE - p.longitude::DOUBLE) / 2), 2) AS hv)),
fin AS (
  SELECT airliner_id, time, received_at, status AS reported_status,
         CASE WHEN coalesce(s1 = 'ready_for_takeoff' AND velocity > 400 AND altitude IS NOT NULL
                            AND altitude::INT - origin_altitude::INT >= 100, false) THEN 'in_flight'
              WHEN coalesce(s1 = 'ready_to_land' AND velocity < 10, false) THEN 'waiting_to_be_checked_by_a_mechanic'
              ELSE s1 END AS status
  FROM s1)
SELECT * FROM fin WHERE status IS DISTINCT FROM reported_status
