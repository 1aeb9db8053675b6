-- One row per POI object of the valid replies.
WITH parsed AS (
  SELECT request_id, location, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
  FROM geo_responses
), valid AS (
  SELECT request_id, location, b FROM parsed
  WHERE b IS NOT NULL
    AND coalesce(regexp_full_match(json_extract_string(b, '$.status'), '[+-]?0*[1-9][0-9]*'), false)
    AND json_type(b, '$.regeocode') = 'OBJECT'
    AND len(json_keys(b, '$.regeocode')) > 0
), plist AS (
  SELECT request_id, CASE WHEN json_type(b, '$.regeocode.pois') = 'ARRAY' THEN json_extract(b, '$.regeocode.pois[*]') ELSE [] END AS p
  FROM valid
), pois AS (
  SELECT request_id, CAST(i - 1 AS INTEGER) AS position, p[i] AS e
  FROM plist, range(1, len(p) + 1) t(i) WHERE json_type(p[i]) = 'OBJECT'
), poi AS (
  SELECT request_id, position,
    json_extract_string(e, '$.name') AS name,
    json_extract_string(e, '$.businessarea') AS businessarea,
    json_extract_string(e, '$.type') AS type
  FROM pois
)
SELECT request_id, position, name, businessarea, type FROM poi
