SELECT e.employee_id, e.lastname || ' ' || e.firstname AS controller_name,
       count(DISTINCT fe.flight_id)::BIGINT AS current_workload
FROM employee e JOIN flight_employee fe USING (employee_id)
WHERE e.title = 'flight_controller'
GROUP BY e.employee_id, e.lastname, e.firstname
