SELECT DISTINCT 'employee' AS table_name, 'title_length' AS rule, employee_id::VARCHAR AS row_key
FROM employee WHERE length(title) < 2 OR length(title) > 50
UNION SELECT 'passenger', 'passport_length', passenger_id::VARCHAR FROM passenger WHERE length(passport_number) > 20
