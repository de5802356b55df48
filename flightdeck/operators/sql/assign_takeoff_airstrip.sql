WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airliner_id ORDER BY time DESC, received_at DESC) AS rn FROM airliner_position) WHERE rn = 1),
open_f AS (SELECT * FROM (SELECT airliner_id, flight_id, row_number() OVER (PARTITION BY airliner_id
             ORDER BY scheduled_departure_time DESC, flight_id DESC) AS rn FROM flight WHERE actual_arrival_time IS NULL)
           WHERE rn = 1),
w AS (SELECT fa.airstrip_id, count(DISTINCT l.airliner_id) AS n
      FROM latest l JOIN open_f o USING (airliner_id) JOIN flight_airstrip fa ON fa.flight_id = o.flight_id
      WHERE (l.status = 'ready_for_takeoff' AND fa.usage_type = 'takeoff')
         OR (l.status = 'ready_to_land' AND fa.usage_type = 'landing')
      GROUP BY fa.airstrip_id),
c AS (SELECT s.airport_id, s.airstrip_id, coalesce(w.n, 0)::BIGINT AS waiting_aircraft,
             row_number() OVER (PARTITION BY s.airport_id ORDER BY coalesce(w.n, 0), s.airstrip_id) AS rn
      FROM airstrip s LEFT JOIN w USING (airstrip_id))
SELECT airport_id, airstrip_id, waiting_aircraft FROM c WHERE rn = 1
