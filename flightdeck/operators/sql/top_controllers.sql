WITH a AS (SELECT max(time) AS anchor FROM airliner_position),
counted AS (
  SELECT DISTINCT f.flight_id FROM flight f, a
  WHERE f.scheduled_departure_time BETWEEN a.anchor - INTERVAL 1 MONTH AND a.anchor),
ctl AS (SELECT * FROM employee WHERE title = 'flight_controller'),
pairs AS (
  SELECT DISTINCT fe.employee_id, fe.flight_id
  FROM flight_employee fe JOIN counted USING (flight_id)
  WHERE fe.employee_id IN (SELECT employee_id FROM ctl))
SELECT c.employee_id, c.lastname, c.firstname, c.patronymic, count(*)::BIGINT AS flight_num
FROM pairs p JOIN ctl c USING (employee_id)
GROUP BY ALL
ORDER BY flight_num DESC, employee_id
LIMIT 5
