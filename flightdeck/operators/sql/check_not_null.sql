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
