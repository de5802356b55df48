WITH req AS (SELECT * FROM assignment_request WHERE kind = 'airstrip'),
f AS (SELECT DISTINCT flight_id, scheduled_arrival_time, scheduled_departure_time FROM flight),
p AS (SELECT r.seq, r.flight_id, s.airstrip_id, f.scheduled_arrival_time AS a
      FROM req r JOIN f USING (flight_id) JOIN airstrip s ON s.airport_id = r.airport_id),
links AS (SELECT DISTINCT airstrip_id, flight_id FROM flight_airstrip),
load AS (
  SELECT p.seq, p.airstrip_id,
         count(DISTINCT CASE WHEN o.scheduled_arrival_time BETWEEN p.a - INTERVAL 30 MINUTE AND p.a + INTERVAL 30 MINUTE
                               OR o.scheduled_departure_time BETWEEN p.a - INTERVAL 30 MINUTE AND p.a + INTERVAL 30 MINUTE
                             THEN o.flight_id END) AS n
  FROM p LEFT JOIN links k ON k.airstrip_id = p.airstrip_id LEFT JOIN f o ON o.flight_id = k.flight_id
  GROUP BY p.seq, p.airstrip_id),
best AS (SELECT seq, airstrip_id FROM (
           SELECT seq, airstrip_id, row_number() OVER (PARTITION BY seq ORDER BY n, airstrip_id) AS rn FROM load)
         WHERE rn = 1),
existing AS (SELECT flight_id, min(airstrip_id) AS strip FROM flight_airstrip WHERE usage_type = 'landing'
             GROUP BY flight_id),
j AS (
  SELECT r.seq, r.flight_id, r.airport_id, e.strip AS existing, b.airstrip_id AS winner,
         CASE WHEN e.strip IS NOT NULL THEN 'already_assigned'
              WHEN r.flight_id NOT IN (SELECT flight_id FROM f) THEN 'flight_not_found'
              WHEN r.airport_id NOT IN (SELECT airport_id FROM airstrip) THEN 'no_airstrip'
              WHEN EXISTS (SELECT 1 FROM links k WHERE k.flight_id = r.flight_id AND k.airstrip_id = b.airstrip_id)
                   THEN 'conflict'
              ELSE 'assigned' END AS outcome
  FROM req r LEFT JOIN existing e USING (flight_id) LEFT JOIN best b USING (seq))
SELECT seq, flight_id,
       CASE outcome WHEN 'already_assigned' THEN existing WHEN 'assigned' THEN winner END AS airstrip_id,
       outcome,
       CASE outcome WHEN 'already_assigned' THEN 'flight ' || flight_id || ' already lands on strip ' || existing
                    WHEN 'flight_not_found' THEN 'flight ' || flight_id || ' not found'
                    WHEN 'no_airstrip' THEN 'airport ' || airport_id || ' has no strip'
                    WHEN 'conflict' THEN 'strip ' || winner || ' is already linked to flight ' || flight_id
                    ELSE 'strip ' || winner || ' assigned to flight ' || flight_id END AS message
FROM j
