SELECT 'airport' AS table_name, 'primary_key' AS rule, airport_id::VARCHAR AS row_key, count(*)::BIGINT AS copies FROM airport GROUP BY 1, 2, 3 HAVING count(*) > 1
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
UNION ALL SELECT 'passenger', 'passport_unique', passport_number, count(*) FROM passenger WHERE passport_number IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
