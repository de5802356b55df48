WITH ends AS (
  SELECT fa.flight_id,
         min(CASE WHEN fa.usage_type = 'takeoff' THEN fa.airstrip_id END) AS t_strip,
         min(CASE WHEN fa.usage_type = 'landing' THEN fa.airstrip_id END) AS l_strip
  FROM flight_airstrip fa JOIN airstrip s USING (airstrip_id) GROUP BY fa.flight_id),
f AS (SELECT DISTINCT * FROM flight),
x AS (
  SELECT f.*, o.latitude AS olat, o.longitude AS olon, o.altitude AS oalt,
         d.latitude AS dlat, d.longitude AS dlon, d.altitude AS dalt
  FROM f LEFT JOIN ends e USING (flight_id)
  LEFT JOIN airstrip ts ON ts.airstrip_id = e.t_strip LEFT JOIN airport o ON o.airport_id = ts.airport_id
  LEFT JOIN airstrip ls ON ls.airstrip_id = e.l_strip LEFT JOIN airport d ON d.airport_id = ls.airport_id)
SELECT flight_id, airliner_id, scheduled_departure_time - INTERVAL 1 HOUR AS time, olat AS latitude, olon AS longitude,
       oalt AS altitude, 0::DECIMAL(6,2) AS velocity, 'ready_for_takeoff' AS status FROM x WHERE olat IS NOT NULL
UNION ALL
SELECT flight_id, airliner_id, actual_departure_time, TRY_CAST(olat + 0.009999 AS DECIMAL(8,6)), olon,
       TRY_CAST(oalt::INT + 100 AS SMALLINT), 400, 'in_flight' FROM x WHERE olat IS NOT NULL AND actual_departure_time IS NOT NULL
UNION ALL
SELECT flight_id, airliner_id, scheduled_arrival_time - INTERVAL 25 MINUTE, dlat, dlon, 6000, 800, 'ready_to_land'
FROM x WHERE dlat IS NOT NULL AND actual_departure_time IS NOT NULL
UNION ALL
SELECT flight_id, airliner_id, actual_arrival_time, dlat, dlon, dalt, 0, 'waiting_to_be_checked_by_a_mechanic'
FROM x WHERE dlat IS NOT NULL AND actual_arrival_time IS NOT NULL
