WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airliner_id ORDER BY time DESC, received_at DESC) AS rn
                 FROM airliner_position) WHERE rn = 1),
open_f AS (
  SELECT * FROM (SELECT airliner_id, flight_id,
                        row_number() OVER (PARTITION BY airliner_id ORDER BY scheduled_departure_time DESC, flight_id DESC) AS rn
                 FROM flight WHERE actual_arrival_time IS NULL) WHERE rn = 1),
land AS (
  SELECT fa.flight_id, min(fa.airstrip_id) AS strip
  FROM flight_airstrip fa JOIN airstrip s USING (airstrip_id)
  WHERE fa.usage_type = 'landing' GROUP BY fa.flight_id),
dest AS (
  SELECT o.airliner_id, ap.latitude AS dlat, ap.longitude AS dlon
  FROM open_f o JOIN land l USING (flight_id) JOIN airstrip s ON s.airstrip_id = l.strip
  JOIN airport ap ON ap.airport_id = s.airport_id),
dist AS (
  SELECT l.airliner_id, l.latitude, l.longitude,
         2 * 6371.0 * atan2(sqrt(hv), sqrt(1 - hv)) AS distance_km
  FROM latest l JOIN dest d USING (airliner_id),
  LATERAL (SELECT pow(sin(radians(d.dlat::DOUBLE - l.latitude::DOUBLE) / 2), 2)
                  + cos(radians(l.latitude::DOUBLE)) * cos(radians(d.dlat::DOUBLE))
                    * pow(sin(radians(d.dlon::DOUBLE - l.longitude::DOUBLE) / 2), 2) AS hv)
  WHERE l.status = 'in_flight')
SELECT * FROM dist WHERE distance_km < 20
