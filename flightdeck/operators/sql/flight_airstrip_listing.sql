SELECT DISTINCT fa.airstrip_id, s.airport_id, fa.flight_id, fa.usage_type
FROM flight_airstrip fa JOIN airstrip s USING (airstrip_id)
WHERE fa.flight_id IN (SELECT flight_id FROM flight)
