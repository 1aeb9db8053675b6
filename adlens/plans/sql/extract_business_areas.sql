-- Business-area names of each valid reply.
WITH parsed AS (
  SELECT request_id, location, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
  FROM geo_responses
), valid AS (
  SELECT request_id, location, b FROM parsed
  WHERE b IS NOT NULL
    AND coalesce(regexp_full_match(json_extract_string(b, '$.status'), '[+-]?0*[1-9][0-9]*'), false)
    AND json_type(b, '$.regeocode') = 'OBJECT'
    AND len(json_keys(b, '$.regeocode')) > 0
)
SELECT request_id, list_transform(list_filter(list_filter(CASE WHEN json_type(b, '$.regeocode.addressComponent.businessAreas') = 'ARRAY' THEN json_extract(b, '$.regeocode.addressComponent.businessAreas[*]') ELSE [] END, lambda e: json_type(e) = 'OBJECT'), lambda e: json_type(e, '$.name') = 'VARCHAR'), lambda e: json_extract_string(e, '$.name')) AS areas FROM valid
