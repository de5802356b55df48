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
