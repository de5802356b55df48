WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airliner_id, time ORDER BY received_at DESC) AS rn FROM airliner_position) WHERE rn = 1),
p AS (SELECT airliner_id, time, latitude, longitude,
             lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(time) OVER w AS ptime
      FROM s WINDOW w AS (PARTITION BY airliner_id ORDER BY time)),
ap AS (SELECT airport_id, latitude::DOUBLE AS alat, longitude::DOUBLE AS alon, airspace_radius::DOUBLE AS r
       FROM airport WHERE airspace_radius IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (
  SELECT p.airliner_id, p.time, ap.airport_id, ap.r, p.ptime,
         CASE WHEN p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180 THEN
           2 * 6371.0 * atan2(sqrt(least(1, greatest(0, h1))), sqrt(1 - least(1, greatest(0, h1)))) END AS d1,
         CASE WHEN p.plat BETWEEN -90 AND 90 AND p.plon BETWEEN -180 AND 180 THEN
           2 * 6371.0 * atan2(sqrt(least(1, greatest(0, h2))), sqrt(1 - least(1, greatest(0, h2)))) END AS d2
  FROM p CROSS JOIN ap,
  LATERAL (SELECT pow(sin(radians(ap.alat - p.latitude::DOUBLE) / 2), 2)
                  + cos(radians(p.latitude::DOUBLE)) * cos(radians(ap.alat))
                    * pow(sin(radians(ap.alon - p.longitude::DOUBLE) / 2), 2) AS h1,
                  pow(sin(radians(ap.alat - p.plat::DOUBLE) / 2), 2)
                  + cos(radians(p.plat::DOUBLE)) * cos(radians(ap.alat))
                    * pow(sin(radians(ap.alon - p.plon::DOUBLE) / 2), 2) AS h2))
SELECT airliner_id, airport_id, time FROM d
WHERE d1 <= r AND (ptime IS NULL OR d2 IS NULL OR NOT d2 <= r)
