WITH fits AS (
  SELECT a.airliner_id, h.hangar_id,
         row_number() OVER (PARTITION BY a.airliner_id ORDER BY h.width * h.length * h.height, h.hangar_id) AS rn
  FROM airliner a JOIN hangar h ON h.airport_id = a.airport_id
  WHERE h.width >= a.width AND h.length >= a.length AND h.height >= a.height)
SELECT a.airliner_id, f.hangar_id
FROM (SELECT DISTINCT airliner_id FROM airliner) a LEFT JOIN fits f ON f.airliner_id = a.airliner_id AND f.rn = 1
