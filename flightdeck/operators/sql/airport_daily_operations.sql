WITH f AS (SELECT DISTINCT * FROM flight),
e AS (
  SELECT flight_id, min(CASE WHEN usage_type = 'takeoff' THEN airstrip_id END) AS t_strip,
         min(CASE WHEN usage_type = 'landing' THEN airstrip_id END) AS l_strip
  FROM flight_airstrip JOIN airstrip USING (airstrip_id) GROUP BY flight_id),
p AS (SELECT flight_id, count(passenger_id) AS n FROM flight_ticket GROUP BY flight_id),
o AS (
  SELECT s.airport_id, f.scheduled_departure_time::DATE AS d, count(*) AS departures,
         count(f.actual_departure_time) AS departed,
         avg((epoch_us(f.actual_departure_time) - epoch_us(f.scheduled_departure_time)) / 1e6) AS delay,
         sum(coalesce(p.n, 0)) AS passengers
  FROM f JOIN e USING (flight_id) JOIN airstrip s ON s.airstrip_id = e.t_strip LEFT JOIN p ON p.flight_id = f.flight_id
  GROUP BY ALL),
i AS (
  SELECT s.airport_id, f.scheduled_arrival_time::DATE AS d, count(*) AS arrivals,
         count(f.actual_arrival_time) AS landed,
         avg((epoch_us(f.actual_arrival_time) - epoch_us(f.scheduled_arrival_time)) / 1e6) AS delay,
         sum(coalesce(p.n, 0)) AS passengers
  FROM f JOIN e USING (flight_id) JOIN airstrip s ON s.airstrip_id = e.l_strip LEFT JOIN p ON p.flight_id = f.flight_id
  GROUP BY ALL)
SELECT airport_id, d AS operation_date, coalesce(departures, 0)::BIGINT AS departures,
       coalesce(departed, 0)::BIGINT AS departed, o.delay AS avg_departure_delay_s,
       coalesce(o.passengers, 0)::BIGINT AS passengers_out, coalesce(arrivals, 0)::BIGINT AS arrivals,
       coalesce(landed, 0)::BIGINT AS landed, i.delay AS avg_arrival_delay_s,
       coalesce(i.passengers, 0)::BIGINT AS passengers_in
FROM o FULL JOIN i USING (airport_id, d)
