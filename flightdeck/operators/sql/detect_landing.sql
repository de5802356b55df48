WITH ll AS (SELECT flight_id, min(airstrip_id) AS strip FROM flight_airstrip
            WHERE usage_type = 'landing' GROUP BY flight_id),
ctx AS (
  SELECT * FROM (
    SELECT f.airliner_id, f.flight_id, ll.strip,
           row_number() OVER (PARTITION BY f.airliner_id ORDER BY f.scheduled_arrival_time DESC, f.flight_id DESC) AS rn
    FROM flight f JOIN ll USING (flight_id) WHERE f.actual_arrival_time IS NULL) WHERE rn = 1),
j AS (
  SELECT p.airliner_id, p.time, p.received_at, p.status AS reported_status, c.flight_id, c.strip,
         coalesce(p.status = 'ready_to_land' AND p.velocity < 10, false) AS fires
  FROM airliner_position p LEFT JOIN ctx c USING (airliner_id))
SELECT airliner_id, time, received_at, reported_status,
       CASE WHEN fires THEN 'waiting_to_be_checked_by_a_mechanic' ELSE reported_status END AS status,
       CASE WHEN fires THEN flight_id END AS flight_id,
       CASE WHEN fires THEN strip END AS airstrip_id
FROM j
