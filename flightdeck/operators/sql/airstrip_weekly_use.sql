WITH f AS (SELECT DISTINCT flight_id, date_trunc('week', scheduled_departure_time)::DATE AS week_start FROM flight),
u AS (
  SELECT s.airport_id, s.airstrip_id, w.week_start,
         (SELECT count(DISTINCT l.flight_id) FROM flight_airstrip l JOIN f USING (flight_id)
          WHERE l.airstrip_id = s.airstrip_id AND f.week_start = w.week_start) AS flights
  FROM airstrip s CROSS JOIN (SELECT DISTINCT week_start FROM f) w)
SELECT *, flights = min(flights) OVER (PARTITION BY airport_id, week_start) AS least_used FROM u
