WITH f AS (SELECT DISTINCT * FROM flight),
r AS (
  SELECT flight_id, 1 AS r FROM f WHERE actual_arrival_time IS NOT NULL
     AND (actual_departure_time IS NULL OR NOT actual_departure_time < actual_arrival_time)
  UNION ALL SELECT flight_id, 2 FROM f WHERE airliner_id NOT IN (SELECT airliner_id FROM airliner)
  UNION ALL SELECT flight_id, 3 FROM flight_airstrip WHERE airstrip_id NOT IN (SELECT airstrip_id FROM airstrip)
     OR (usage_type IS NOT NULL AND usage_type NOT IN ('takeoff', 'landing'))
  UNION ALL SELECT flight_id, 4 FROM flight_employee WHERE employee_id NOT IN (SELECT employee_id FROM employee)
  UNION ALL SELECT flight_id, 5 FROM flight_ticket WHERE passenger_id IS NOT NULL
     AND passenger_id NOT IN (SELECT passenger_id FROM passenger)),
m AS (SELECT flight_id, min(r) AS r FROM r GROUP BY flight_id)
SELECT f.flight_id, m.r IS NULL AS accepted,
       CASE m.r WHEN 1 THEN 'flight_times' WHEN 2 THEN 'airliner' WHEN 3 THEN 'strip' WHEN 4 THEN 'crew'
                WHEN 5 THEN 'ticket' END AS reason
FROM (SELECT DISTINCT flight_id FROM f) f LEFT JOIN m USING (flight_id)
