SELECT airliner_id, altitude, latitude, longitude, time, direction, pitch, velocity, status, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY airliner_id ORDER BY time DESC, received_at DESC) AS rn
      FROM airliner_position)
WHERE rn = 1
