WITH req AS (SELECT * FROM assignment_request WHERE kind = 'controller'),
af AS (SELECT airliner_id, flight_id FROM (
         SELECT airliner_id, flight_id, row_number() OVER (PARTITION BY airliner_id
                ORDER BY scheduled_arrival_time DESC, flight_id DESC) AS rn
         FROM flight WHERE actual_arrival_time IS NULL) WHERE rn = 1),
ctl AS (SELECT DISTINCT airport_id, employee_id FROM employee
        WHERE title = 'flight_controller' AND airport_id IS NOT NULL),
nd AS (SELECT DISTINCT flight_id FROM flight WHERE actual_departure_time IS NULL),
l AS (SELECT fe.employee_id, count(DISTINCT fe.flight_id) AS n FROM flight_employee fe JOIN nd USING (flight_id)
      GROUP BY fe.employee_id),
best AS (SELECT airport_id, employee_id FROM (
           SELECT c.airport_id, c.employee_id, row_number() OVER (PARTITION BY c.airport_id
                  ORDER BY coalesce(l.n, 0), c.employee_id) AS rn
           FROM ctl c LEFT JOIN l USING (employee_id)) WHERE rn = 1),
j AS (
  SELECT r.seq, r.airliner_id, r.airport_id, af.flight_id, b.employee_id AS winner,
         CASE WHEN af.flight_id IS NULL THEN 'no_active_flight'
              WHEN b.employee_id IS NULL THEN 'no_controller'
              WHEN EXISTS (SELECT 1 FROM flight_employee fe WHERE fe.employee_id = b.employee_id
                           AND fe.flight_id = af.flight_id) THEN 'conflict'
              ELSE 'assigned' END AS outcome
  FROM req r LEFT JOIN af USING (airliner_id) LEFT JOIN best b ON b.airport_id = r.airport_id)
SELECT seq, flight_id, CASE WHEN outcome = 'assigned' THEN winner END AS employee_id, outcome,
       CASE outcome WHEN 'no_active_flight' THEN 'aircraft ' || airliner_id || ' has no open flight'
                    WHEN 'no_controller' THEN 'airport ' || airport_id || ' has no flight controller'
                    WHEN 'conflict' THEN 'controller ' || winner || ' is already on flight ' || flight_id
                    ELSE 'controller ' || winner || ' assigned to flight ' || flight_id END AS message
FROM j
