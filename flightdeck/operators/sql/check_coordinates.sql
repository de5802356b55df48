SELECT 'airport' AS table_name, 'latitude' AS rule, airport_id::VARCHAR AS row_key FROM airport WHERE NOT latitude BETWEEN -90 AND 90
UNION SELECT 'airport', 'longitude', airport_id::VARCHAR FROM airport WHERE NOT longitude BETWEEN -180 AND 180
UNION SELECT 'airstrip', 'latitude', airstrip_id::VARCHAR FROM airstrip WHERE NOT latitude BETWEEN -90 AND 90
UNION SELECT 'airstrip', 'longitude', airstrip_id::VARCHAR FROM airstrip WHERE NOT longitude BETWEEN -180 AND 180
UNION SELECT 'hangar', 'latitude', hangar_id::VARCHAR FROM hangar WHERE NOT latitude BETWEEN -90 AND 90
UNION SELECT 'hangar', 'longitude', hangar_id::VARCHAR FROM hangar WHERE NOT longitude BETWEEN -180 AND 180
UNION SELECT 'airliner_position', 'latitude', airliner_id::VARCHAR || '|' || strftime(time, '%Y-%m-%d %H:%M:%S.%f') FROM airliner_position WHERE NOT latitude BETWEEN -90 AND 90
UNION SELECT 'airliner_position', 'longitude', airliner_id::VARCHAR || '|' || strftime(time, '%Y-%m-%d %H:%M:%S.%f') FROM airliner_position WHERE NOT longitude BETWEEN -180 AND 180
