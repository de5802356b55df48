SELECT airliner_id, flight_id FROM (
  SELECT airliner_id, flight_id,
         row_number() OVER (PARTITION BY airliner_id
                            ORDER BY scheduled_arrival_time DESC, flight_id DESC) AS rn
  FROM flight WHERE actual_arrival_time IS NULL)
WHERE rn = 1
