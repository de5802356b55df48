WITH a AS (SELECT max(time) AS anchor FROM airliner_position),
counted AS (SELECT DISTINCT f.flight_id FROM flight f, a
            WHERE f.scheduled_departure_time BETWEEN a.anchor - INTERVAL 1 MONTH AND a.anchor),
ranked AS (
  SELECT c.flight_id, count(t.passenger_id)::BIGINT AS sales_num
  FROM counted c LEFT JOIN flight_ticket t USING (flight_id)
  GROUP BY c.flight_id ORDER BY sales_num DESC, c.flight_id LIMIT 10),
ends AS (
  SELECT fa.flight_id,
         min(CASE WHEN fa.usage_type = 'takeoff' THEN fa.airstrip_id END) AS t_strip,
         min(CASE WHEN fa.usage_type = 'landing' THEN fa.airstrip_id END) AS l_strip
  FROM flight_airstrip fa JOIN airstrip s USING (airstrip_id)
  GROUP BY fa.flight_id)
SELECT r.flight_id, r.sales_num, o.name AS origin_name, o.country AS origin_country,
       d.name AS destination_name, d.country AS destination_country
FROM ranked r LEFT JOIN ends e USING (flight_id)
LEFT JOIN airstrip ts ON ts.airstrip_id = e.t_strip LEFT JOIN airport o ON o.airport_id = ts.airport_id
LEFT JOIN airstrip ls ON ls.airstrip_id = e.l_strip LEFT JOIN airport d ON d.airport_id = ls.airport_id
