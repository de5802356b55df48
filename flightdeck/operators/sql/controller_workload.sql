WITH ctl AS (SELECT DISTINCT airport_id, employee_id FROM employee
             WHERE title = 'flight_controller' AND airport_id IS NOT NULL),
nd AS (SELECT DISTINCT flight_id FROM flight WHERE actual_departure_time IS NULL),
l AS (SELECT fe.employee_id, count(DISTINCT fe.flight_id) AS n FROM flight_employee fe JOIN nd USING (flight_id)
      GROUP BY fe.employee_id)
SELECT c.airport_id, c.employee_id, coalesce(l.n, 0)::BIGINT AS current_flights
FROM ctl c LEFT JOIN l USING (employee_id)
