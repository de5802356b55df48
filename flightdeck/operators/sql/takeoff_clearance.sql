WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airliner_id ORDER BY time DESC, received_at DESC) AS rn FROM airliner_position) WHERE rn = 1),
tl AS (SELECT flight_id, min(airstrip_id) AS strip FROM flight_airstrip WHERE usage_type = 'takeoff' GROUP BY flight_id),
f AS (SELECT * FROM (SELECT f.airliner_id, tl.strip, row_number() OVER (PARTITION BY f.airliner_id
        ORDER BY f.scheduled_departure_time DESC, f.flight_id DESC) AS rn
      FROM flight f JOIN tl USING (flight_id) WHERE f.actual_arrival_time IS NULL) WHERE rn = 1)
SELECT l.airliner_id, f.strip AS airstrip_id, coalesce(s.current_status = 'free', false) AS cleared
FROM latest l LEFT JOIN f USING (airliner_id) LEFT JOIN airstrip s ON s.airstrip_id = f.strip
WHERE l.status = 'ready_for_takeoff'
