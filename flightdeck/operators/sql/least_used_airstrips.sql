WITH a AS (SELECT max(time) AS anchor FROM airliner_position),
counted AS (SELECT DISTINCT f.flight_id FROM flight f, a
            WHERE f.scheduled_departure_time BETWEEN a.anchor - INTERVAL 7 DAY AND a.anchor),
c AS (SELECT s.airport_id, fa.airstrip_id, count(DISTINCT fa.flight_id)::BIGINT AS flight_num
      FROM flight_airstrip fa JOIN counted USING (flight_id) JOIN airstrip s USING (airstrip_id)
      GROUP BY ALL)
SELECT airport_id, airstrip_id, flight_num FROM c WHERE flight_num = (SELECT min(flight_num) FROM c)
