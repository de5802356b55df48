SELECT DISTINCT 'airport' AS table_name, 'airport_altitude' AS rule, airport_id::VARCHAR AS row_key FROM airport WHERE altitude >= 2000
UNION SELECT 'airliner_position', 'position_altitude', airliner_id::VARCHAR || '|' || strftime(time, '%Y-%m-%d %H:%M:%S.%f') FROM airliner_position WHERE altitude >= 20000
UNION SELECT 'employee', 'employee_age', employee_id::VARCHAR FROM employee WHERE NOT (age > 18 AND age < 80)
