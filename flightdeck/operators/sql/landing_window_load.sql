WITH f AS (SELECT DISTINCT flight_id, scheduled_arrival_time, scheduled_departure_time FROM flight),
land AS (SELECT flight_id, min(airstrip_id) AS airstrip_id FROM flight_airstrip
         WHERE usage_type = 'landing' GROUP BY flight_id),
probe AS (SELECT f.flight_id, l.airstrip_id, f.scheduled_arrival_time AS a FROM f JOIN land l USING (flight_id)),
links AS (SELECT DISTINCT airstrip_id, flight_id FROM flight_airstrip)
SELECT p.flight_id, p.airstrip_id,
       count(DISTINCT CASE WHEN o.flight_id <> p.flight_id AND (
             o.scheduled_arrival_time BETWEEN p.a - INTERVAL 30 MINUTE AND p.a + INTERVAL 30 MINUTE
          OR o.scheduled_departure_time BETWEEN p.a - INTERVAL 30 MINUTE AND p.a + INTERVAL 30 MINUTE)
          THEN o.flight_id END)::BIGINT AS other_flights
FROM probe p LEFT JOIN links k ON k.airstrip_id = p.airstrip_id LEFT JOIN f o ON o.flight_id = k.flight_id
GROUP BY p.flight_id, p.airstrip_id
