WITH ends AS (
  SELECT fa.flight_id,
         min(CASE WHEN fa.usage_type = 'takeoff' THEN fa.airstrip_id END) AS t_strip,
         min(CASE WHEN fa.usage_type = 'landing' THEN fa.airstrip_id END) AS l_strip
  FROM flight_airstrip fa JOIN airstrip s USING (airstrip_id)
  GROUP BY fa.flight_id),
f AS (
  SELECT DISTINCT fl.flight_id, ts.airport_id AS origin_airport_id, ls.airport_id AS destination_airport_id
  FROM flight fl LEFT JOIN ends e USING (flight_id)
  LEFT JOIN airstrip ts ON ts.airstrip_id = e.t_strip
  LEFT JOIN airstrip ls ON ls.airstrip_id = e.l_strip)
SELECT f.origin_airport_id, f.destination_airport_id,
       count(DISTINCT f.flight_id)::BIGINT AS flights,
       count(t.passenger_id)::BIGINT AS sold_tickets,
       (count(t.ticket_number) - count(t.passenger_id))::BIGINT AS empty_tickets
FROM f LEFT JOIN flight_ticket t USING (flight_id)
GROUP BY ALL
