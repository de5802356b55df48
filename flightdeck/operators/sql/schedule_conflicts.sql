WITH e AS (
  SELECT flight_id, min(CASE WHEN usage_type = 'takeoff' THEN airstrip_id END) AS t_strip,
         min(CASE WHEN usage_type = 'landing' THEN airstrip_id END) AS l_strip
  FROM flight_airstrip JOIN airstrip USING (airstrip_id) GROUP BY flight_id),
f AS (
  SELECT DISTINCT f.flight_id, f.airliner_id, f.scheduled_departure_time AS dep, f.scheduled_arrival_time AS arr,
         a.airport_id AS origin, b.airport_id AS destination
  FROM flight f LEFT JOIN e USING (flight_id)
  LEFT JOIN airstrip a ON a.airstrip_id = e.t_strip LEFT JOIN airstrip b ON b.airstrip_id = e.l_strip),
l AS (SELECT *, lag(flight_id) OVER w AS other, lag(destination) OVER w AS place
      FROM f WINDOW w AS (PARTITION BY airliner_id ORDER BY dep, flight_id)),
c AS (SELECT DISTINCT employee_id, f.* FROM flight_employee JOIN employee USING (employee_id) JOIN f USING (flight_id)
      WHERE title = 'pilot')
SELECT 'aircraft_overlap' AS rule, x.airliner_id AS resource_id, x.flight_id, max_by(y.flight_id, (y.dep, y.flight_id)) AS other_flight_id
FROM f x JOIN f y ON x.airliner_id = y.airliner_id AND (y.dep, y.flight_id) < (x.dep, x.flight_id) AND y.arr > x.dep
GROUP BY x.airliner_id, x.flight_id
UNION ALL
SELECT 'aircraft_elsewhere', airliner_id, flight_id, other FROM l WHERE place <> origin
UNION ALL
SELECT 'pilot_second_flight', x.employee_id, x.flight_id, max_by(y.flight_id, (y.dep, y.flight_id))
FROM c x JOIN c y ON x.employee_id = y.employee_id AND (y.dep, y.flight_id) < (x.dep, x.flight_id) AND y.dep::DATE = x.dep::DATE
GROUP BY x.employee_id, x.flight_id
