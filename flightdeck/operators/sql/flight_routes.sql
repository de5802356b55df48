WITH ends AS (
  SELECT fa.flight_id,
         min(CASE WHEN fa.usage_type = 'takeoff' THEN fa.airstrip_id END) AS t_strip,
         min(CASE WHEN fa.usage_type = 'landing' THEN fa.airstrip_id END) AS l_strip
  FROM flight_airstrip fa JOIN airstrip s USING (airstrip_id)
  GROUP BY fa.flight_id)
SELECT f.flight_id,
       o.airport_id AS origin_airport_id, o.name AS origin_name, o.country AS origin_country,
       d.airport_id AS destination_airport_id, d.name AS destination_name, d.country AS destination_country
FROM (SELECT DISTINCT flight_id FROM flight) f
LEFT JOIN ends e USING (flight_id)
LEFT JOIN airstrip ts ON ts.airstrip_id = e.t_strip
LEFT JOIN airport o ON o.airport_id = ts.airport_id
LEFT JOIN airstrip ls ON ls.airstrip_id = e.l_strip
LEFT JOIN airport d ON d.airport_id = ls.airport_id
