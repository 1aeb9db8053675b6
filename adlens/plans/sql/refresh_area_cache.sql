-- The whole area cache after resolving the cells it could not answer.
WITH pts AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(long, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*') AND isfinite(TRY_CAST(regexp_extract(long, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(long, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE) END, 0.0) AS lon_deg, coalesce(CASE WHEN regexp_full_match(lat, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*') AND isfinite(TRY_CAST(regexp_extract(lat, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(lat, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE) END, 0.0) AS lat_deg FROM adlog
), cells AS (
  SELECT *,
    CASE WHEN lon_deg BETWEEN -180 AND 180 AND lat_deg BETWEEN -90 AND 90 THEN
      list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz',
        CAST((list_sum([(((gx >> k) & 1) << (2 * k + 1)) | (((gy >> k) & 1) << (2 * k)) for k in range(20)]) >> (35 - 5 * j)) & 31 AS INTEGER) + 1, 1)
        for j in range(8)], 'string_agg', '')
    END AS cell,
    lon_deg BETWEEN 73 AND 135 AND lat_deg BETWEEN 3 AND 54 AS in_box
  FROM (SELECT *,
      least(CAST(floor((lon_deg + 180.0) / 360.0 * 1048576.0) AS BIGINT), 1048575) AS gx,
      least(CAST(floor((lat_deg + 90.0) / 180.0 * 1048576.0) AS BIGINT), 1048575) AS gy
    FROM pts)
), needs AS (
  SELECT cell AS geohash, min([lon_deg, lat_deg]) AS p, count(*) AS n_rows
  FROM cells WHERE in_box AND cell NOT IN (SELECT geohash FROM area_cache WHERE areas IS NOT NULL)
  GROUP BY cell
), parsed AS (
  SELECT request_id, location, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
  FROM geo_responses
), valid AS (
  SELECT request_id, location, b FROM parsed
  WHERE b IS NOT NULL
    AND coalesce(regexp_full_match(json_extract_string(b, '$.status'), '[+-]?0*[1-9][0-9]*'), false)
    AND json_type(b, '$.regeocode') = 'OBJECT'
    AND len(json_keys(b, '$.regeocode')) > 0
), answers AS (
  SELECT request_id, list_transform(list_filter(list_filter(CASE WHEN json_type(b, '$.regeocode.addressComponent.businessAreas') = 'ARRAY' THEN json_extract(b, '$.regeocode.addressComponent.businessAreas[*]') ELSE [] END, lambda e: json_type(e) = 'OBJECT'), lambda e: json_type(e, '$.name') = 'VARCHAR'), lambda e: json_extract_string(e, '$.name')) AS areas,
    CASE WHEN regexp_full_match(string_split(location, ',')[1], '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*') AND isfinite(TRY_CAST(regexp_extract(string_split(location, ',')[1], '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(location, ',')[1], '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE) END AS r_lon,
    CASE WHEN regexp_full_match(string_split(location, ',')[2], '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*') AND isfinite(TRY_CAST(regexp_extract(string_split(location, ',')[2], '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(location, ',')[2], '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE) END AS r_lat
  FROM valid WHERE len(string_split(location, ',')) = 2
), answer_cells AS (
  SELECT *,
    list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz',
      CAST((list_sum([(((gx >> k) & 1) << (2 * k + 1)) | (((gy >> k) & 1) << (2 * k)) for k in range(20)]) >> (35 - 5 * j)) & 31 AS INTEGER) + 1, 1)
      for j in range(8)], 'string_agg', '') AS r_cell
  FROM (SELECT *,
      least(CAST(floor((r_lon + 180.0) / 360.0 * 1048576.0) AS BIGINT), 1048575) AS gx,
      least(CAST(floor((r_lat + 90.0) / 180.0 * 1048576.0) AS BIGINT), 1048575) AS gy
    FROM answers
    WHERE r_lon BETWEEN -180 AND 180 AND r_lat BETWEEN -90 AND 90)
), resolved AS (
  SELECT r_cell AS geohash, arg_min(areas, [r_lon, r_lat, CAST(request_id AS DOUBLE)]) AS areas
  FROM answer_cells WHERE r_cell IN (SELECT geohash FROM needs)
  GROUP BY r_cell
), new_cache AS (
  SELECT coalesce(a.geohash, r.geohash) AS geohash, coalesce(a.areas, r.areas) AS areas
  FROM area_cache a FULL OUTER JOIN resolved r ON a.geohash = r.geohash
)
SELECT geohash, areas FROM new_cache
