SELECT DISTINCT 'airliner_position' AS table_name, 'position_status' AS rule, airliner_id::VARCHAR || '|' || strftime(time, '%Y-%m-%d %H:%M:%S.%f') AS row_key
FROM airliner_position
WHERE status NOT IN ('in_flight', 'ready_for_takeoff', 'ready_to_land', 'faulty', 'to_be_checked_by_a_mechanic', 'waiting_to_be_checked_by_a_mechanic')
UNION SELECT 'airstrip', 'strip_status', airstrip_id::VARCHAR FROM airstrip WHERE current_status NOT IN ('free', 'not_free')
UNION SELECT 'flight_airstrip', 'usage_type', airstrip_id::VARCHAR || '|' || flight_id::VARCHAR FROM flight_airstrip
WHERE usage_type NOT IN ('takeoff', 'landing')
