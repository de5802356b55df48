SELECT DISTINCT * FROM (
SELECT DISTINCT * FROM (
  SELECT 'airport' AS table_name, 'not_null:' || c AS rule, airport_id::VARCHAR AS row_key FROM (
    SELECT airport_id, unnest([CASE WHEN latitude IS NULL THEN 'latitude' END, CASE WHEN longitude IS NULL THEN 'longitude' END,
           CASE WHEN altitude IS NULL THEN 'altitude' END, CASE WHEN city IS NULL THEN 'city' END,
           CASE WHEN country IS NULL THEN 'country' END]) AS c FROM airport)
  UNION ALL SELECT 'airliner', 'not_null:airport_id', airliner_id::VARCHAR FROM airliner WHERE airport_id IS NULL
  UNION ALL SELECT 'airliner_position', 'not_null:' || c, airliner_id::VARCHAR || '|' || strftime(time, '%Y-%m-%d %H:%M:%S.%f') FROM (
    SELECT airliner_id, time, unnest([CASE WHEN latitude IS NULL THEN 'latitude' END, CASE WHEN longitude IS NULL THEN 'longitude' END,
           CASE WHEN time IS NULL THEN 'time' END, CASE WHEN velocity IS NULL THEN 'velocity' END,
           CASE WHEN status IS NULL THEN 'status' END]) AS c FROM airliner_position)
  UNION ALL SELECT 'flight', 'not_null:' || c, flight_id::VARCHAR FROM (
    SELECT flight_id, unnest([CASE WHEN airliner_id IS NULL THEN 'airliner_id' END,
           CASE WHEN scheduled_departure_time IS NULL THEN 'scheduled_departure_time' END,
           CASE WHEN scheduled_arrival_time IS NULL THEN 'scheduled_arrival_time' END]) AS c FROM flight)
  UNION ALL SELECT 'employee', 'not_null:' || c, employee_id::VARCHAR FROM (
    SELECT employee_id, unnest([CASE WHEN title IS NULL THEN 'title' END, CASE WHEN lastname IS NULL THEN 'lastname' END,
           CASE WHEN firstname IS NULL THEN 'firstname' END, CASE WHEN age IS NULL THEN 'age' END]) AS c FROM employee)
  UNION ALL SELECT 'passenger', 'not_null:' || c, passenger_id::VARCHAR FROM (
    SELECT passenger_id, unnest([CASE WHEN lastname IS NULL THEN 'lastname' END, CASE WHEN firstname IS NULL THEN 'firstname' END,
           CASE WHEN passport_number IS NULL THEN 'passport_number' END,
           CASE WHEN citizenship IS NULL THEN 'citizenship' END]) AS c FROM passenger)
  UNION ALL SELECT 'flight_ticket', 'not_null:flight_id', ticket_number::VARCHAR FROM flight_ticket WHERE flight_id IS NULL
  UNION ALL SELECT 'airstrip', 'not_null:' || c, airstrip_id::VARCHAR FROM (
    SELECT airstrip_id, unnest([CASE WHEN airport_id IS NULL THEN 'airport_id' END,
           CASE WHEN current_status IS NULL THEN 'current_status' END, CASE WHEN latitude IS NULL THEN 'latitude' END,
           CASE WHEN longitude IS NULL THEN 'longitude' END]) AS c FROM airstrip)
  UNION ALL SELECT 'hangar', 'not_null:' || c, hangar_id::VARCHAR FROM (
    SELECT hangar_id, unnest([CASE WHEN airport_id IS NULL THEN 'airport_id' END, CASE WHEN latitude IS NULL THEN 'latitude' END,
           CASE WHEN longitude IS NULL THEN 'longitude' END]) AS c FROM hangar)
) WHERE rule IS NOT NULL
UNION ALL
SELECT DISTINCT 'airport' AS table_name, 'airport_altitude' AS rule, airport_id::VARCHAR AS row_key FROM airport WHERE altitude >= 2000
UNION SELECT 'airliner_position', 'position_altitude', airliner_id::VARCHAR || '|' || strftime(time, '%Y-%m-%d %H:%M:%S.%f') FROM airliner_position WHERE altitude >= 20000
UNION SELECT 'employee', 'employee_age', employee_id::VARCHAR FROM employee WHERE NOT (age > 18 AND age < 80)
UNION ALL
SELECT 'airport' AS table_name, 'latitude' AS rule, airport_id::VARCHAR AS row_key FROM airport WHERE NOT latitude BETWEEN -90 AND 90
UNION SELECT 'airport', 'longitude', airport_id::VARCHAR FROM airport WHERE NOT longitude BETWEEN -180 AND 180
UNION SELECT 'airstrip', 'latitude', airstrip_id::VARCHAR FROM airstrip WHERE NOT latitude BETWEEN -90 AND 90
UNION SELECT 'airstrip', 'longitude', airstrip_id::VARCHAR FROM airstrip WHERE NOT longitude BETWEEN -180 AND 180
UNION SELECT 'hangar', 'latitude', hangar_id::VARCHAR FROM hangar WHERE NOT latitude BETWEEN -90 AND 90
UNION SELECT 'hangar', 'longitude', hangar_id::VARCHAR FROM hangar WHERE NOT longitude BETWEEN -180 AND 180
UNION SELECT 'airliner_position', 'latitude', airliner_id::VARCHAR || '|' || strftime(time, '%Y-%m-%d %H:%M:%S.%f') FROM airliner_position WHERE NOT latitude BETWEEN -90 AND 90
UNION SELECT 'airliner_position', 'longitude', airliner_id::VARCHAR || '|' || strftime(time, '%Y-%m-%d %H:%M:%S.%f') FROM airliner_position WHERE NOT longitude BETWEEN -180 AND 180
UNION ALL
SELECT DISTINCT 'flight' AS table_name, 'flight_times' AS rule, flight_id::VARCHAR AS row_key
FROM flight
WHERE actual_arrival_time IS NOT NULL
  AND (actual_departure_time IS NULL OR NOT actual_departure_time < actual_arrival_time)
UNION ALL
SELECT DISTINCT 'employee' AS table_name, 'title_length' AS rule, employee_id::VARCHAR AS row_key
FROM employee WHERE length(title) < 2 OR length(title) > 50
UNION SELECT 'passenger', 'passport_length', passenger_id::VARCHAR FROM passenger WHERE length(passport_number) > 20
UNION ALL
SELECT DISTINCT 'airliner_position' AS table_name, 'position_status' AS rule, airliner_id::VARCHAR || '|' || strftime(time, '%Y-%m-%d %H:%M:%S.%f') AS row_key
FROM airliner_position
WHERE status NOT IN ('in_flight', 'ready_for_takeoff', 'ready_to_land', 'faulty', 'to_be_checked_by_a_mechanic', 'waiting_to_be_checked_by_a_mechanic')
UNION SELECT 'airstrip', 'strip_status', airstrip_id::VARCHAR FROM airstrip WHERE current_status NOT IN ('free', 'not_free')
UNION SELECT 'flight_airstrip', 'usage_type', airstrip_id::VARCHAR || '|' || flight_id::VARCHAR FROM flight_airstrip
WHERE usage_type NOT IN ('takeoff', 'landing')
UNION ALL
SELECT table_name, rule, row_key FROM (SELECT 'airport' AS table_name, 'primary_key' AS rule, airport_id::VARCHAR AS row_key, count(*)::BIGINT AS copies FROM airport GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'airstrip', 'primary_key', airstrip_id::VARCHAR, count(*) FROM airstrip GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'hangar', 'primary_key', hangar_id::VARCHAR, count(*) FROM hangar GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'airliner', 'primary_key', airliner_id::VARCHAR, count(*) FROM airliner GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'employee', 'primary_key', employee_id::VARCHAR, count(*) FROM employee GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'passenger', 'primary_key', passenger_id::VARCHAR, count(*) FROM passenger GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'flight', 'primary_key', flight_id::VARCHAR, count(*) FROM flight GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'flight_ticket', 'primary_key', ticket_number::VARCHAR, count(*) FROM flight_ticket GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'airliner_position', 'primary_key', airliner_id::VARCHAR || '|' || strftime(time, '%Y-%m-%d %H:%M:%S.%f'), count(*) FROM airliner_position GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'flight_airstrip', 'primary_key', airstrip_id::VARCHAR || '|' || flight_id::VARCHAR, count(*) FROM flight_airstrip GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'flight_employee', 'primary_key', employee_id::VARCHAR || '|' || flight_id::VARCHAR, count(*) FROM flight_employee GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'passenger', 'passport_unique', passport_number, count(*) FROM passenger WHERE passport_number IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1)
UNION ALL
SELECT DISTINCT 'airliner' AS table_name, 'fk:airliner.airport_id' AS rule, airliner_id::VARCHAR AS row_key FROM airliner WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT airport_id FROM airport)
UNION SELECT 'employee', 'fk:employee.airport_id', employee_id::VARCHAR FROM employee WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT airport_id FROM airport)
UNION SELECT 'airstrip', 'fk:airstrip.airport_id', airstrip_id::VARCHAR FROM airstrip WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT airport_id FROM airport)
UNION SELECT 'hangar', 'fk:hangar.airport_id', hangar_id::VARCHAR FROM hangar WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT airport_id FROM airport)
UNION SELECT 'airliner_position', 'fk:airliner_position.airliner_id', airliner_id::VARCHAR || '|' || strftime(time, '%Y-%m-%d %H:%M:%S.%f') FROM airliner_position WHERE airliner_id IS NOT NULL AND airliner_id NOT IN (SELECT airliner_id FROM airliner)
UNION SELECT 'flight', 'fk:flight.airliner_id', flight_id::VARCHAR FROM flight WHERE airliner_id IS NOT NULL AND airliner_id NOT IN (SELECT airliner_id FROM airliner)
UNION SELECT 'flight_ticket', 'fk:flight_ticket.flight_id', ticket_number::VARCHAR FROM flight_ticket WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flight)
UNION SELECT 'flight_airstrip', 'fk:flight_airstrip.flight_id', airstrip_id::VARCHAR || '|' || flight_id::VARCHAR FROM flight_airstrip WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flight)
UNION SELECT 'flight_employee', 'fk:flight_employee.flight_id', employee_id::VARCHAR || '|' || flight_id::VARCHAR FROM flight_employee WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flight)
UNION SELECT 'flight_ticket', 'fk:flight_ticket.passenger_id', ticket_number::VARCHAR FROM flight_ticket WHERE passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT passenger_id FROM passenger)
UNION SELECT 'flight_airstrip', 'fk:flight_airstrip.airstrip_id', airstrip_id::VARCHAR || '|' || flight_id::VARCHAR FROM flight_airstrip WHERE airstrip_id IS NOT NULL AND airstrip_id NOT IN (SELECT airstrip_id FROM airstrip)
UNION SELECT 'flight_employee', 'fk:flight_employee.employee_id', employee_id::VARCHAR || '|' || flight_id::VARCHAR FROM flight_employee WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employee)
UNION SELECT 'employee', 'fk:employee.title', employee_id::VARCHAR FROM employee WHERE title IS NOT NULL AND title NOT IN ('pilot', 'flight_controller', 'mechanic')
)
