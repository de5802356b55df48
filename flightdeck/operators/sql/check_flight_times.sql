SELECT DISTINCT 'flight' AS table_name, 'flight_times' AS rule, flight_id::VARCHAR AS row_key
FROM flight
WHERE actual_arrival_time IS NOT NULL
  AND (actual_departure_time IS NULL OR NOT actual_departure_time < actual_arrival_time)
