WITH req AS (SELECT * FROM assignment_request WHERE kind = 'airstrip'),
f AS (SELECT DISTINCT flight_id, scheduled_arrival_time, scheduled_departure_time FROM flight),
p AS (SELECT r.seq, r.flight_id, s.airstrip_id, f.scheduled_arrival_time AS a
      FROM req r JOIN f USING (flight_id) JOIN airstrip s ON s.airport_id = r.airport_id),
links AS (SELECT DISTINCT airstrip_id, flight_id FROM flight_airstrip)
SELECT p.seq, p.flight_id, p.airstrip_id,
       count(DISTINCT CASE WHEN o.scheduled_arrival_time BETWEEN p.a - INTERVAL 30 MINUTE AND p.a + INTERVAL 30 MINUTE
                             OR o.scheduled_departure_time BETWEEN p.a - INTERVAL 30 MINUTE AND p.a + INTERVAL 30 MINUTE
                           THEN o.flight_id END)::BIGINT AS scheduled_flights
FROM p LEFT JOIN links k ON k.airstrip_id = p.airstrip_id LEFT JOIN f o ON o.flight_id = k.flight_id
GROUP BY p.seq, p.flight_id, p.airstrip_id
