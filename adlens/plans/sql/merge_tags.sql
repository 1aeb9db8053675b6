-- Tag occurrences per profile over its identified rows.
WITH RECURSIVE base AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, * FROM adlog
), idrows AS (
  SELECT rid, sessionid, ids, ids[1] AS anchor FROM (SELECT rid, sessionid, list_filter([
    CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM: ' || imei END,
    CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC: ' || mac END,
    CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD: ' || openudid END,
    CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AD: ' || androidid END,
    CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID: ' || idfa END,
    CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IMM: ' || imeimd5 END,
    CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MCM: ' || macmd5 END,
    CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ODM: ' || openudidmd5 END,
    CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ADM: ' || androididmd5 END,
    CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDM: ' || idfamd5 END,
    CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IMS: ' || imeisha1 END,
    CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MCS: ' || macsha1 END,
    CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ODS: ' || openudidsha1 END,
    CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ADS: ' || androididsha1 END,
    CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDS: ' || idfasha1 END
  ], lambda x: x IS NOT NULL) AS ids FROM base) WHERE len(ids) > 0
), pairs AS (
  SELECT DISTINCT anchor AS a, unnest(ids) AS b FROM idrows
), e AS (
  SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), v AS (
  SELECT DISTINCT a AS id FROM e
), lab(id, c) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT e.b, min(l.c)
  FROM lab l JOIN e ON e.a = l.id JOIN recurring.lab r ON r.id = e.b
  GROUP BY e.b, r.c
  HAVING min(l.c) < r.c
), pts AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(long, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*') AND isfinite(TRY_CAST(regexp_extract(long, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(long, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE) END, 0.0) AS lon_deg, coalesce(CASE WHEN regexp_full_match(lat, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*') AND isfinite(TRY_CAST(regexp_extract(lat, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(lat, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE) END, 0.0) AS lat_deg FROM base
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
), dict_lines AS (
  SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines
), dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname FROM dict_lines WHERE len(f) >= 5 GROUP BY f[5]
), tags AS (
SELECT rid, 'LC' || printf('%02d', adspacetype) AS tag, 1 AS weight FROM base WHERE adspacetype > 0
UNION ALL SELECT rid, 'LN' || adspacetypename, 1 FROM base WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
UNION ALL SELECT rid, 'APP' || name AS tag, 1 AS weight FROM (
  SELECT a.rid, CASE WHEN a.appname IN ('其他', '未知') THEN dict.appname ELSE a.appname END AS name
  FROM base a LEFT JOIN dict ON a.appid = dict.appid
) WHERE coalesce(regexp_matches(name, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
UNION ALL SELECT rid, 'K' || token AS tag, 1 AS weight FROM (
  SELECT rid, unnest(string_split(keywords, '|')) AS token FROM base WHERE keywords IS NOT NULL
) WHERE length(token) BETWEEN 3 AND 8 AND token NOT IN (SELECT value FROM stopword_lines)
UNION ALL SELECT rid, 'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR) AS tag, 1 AS weight FROM base
UNION ALL SELECT rid, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END AS tag, 1 AS weight FROM base
UNION ALL SELECT rid, CASE networkmannername WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002' WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END, 1 FROM base
UNION ALL SELECT rid, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END, 1 FROM base
UNION ALL SELECT rid, 'ZP' || provincename AS tag, 1 AS weight FROM base WHERE coalesce(regexp_matches(provincename, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
UNION ALL SELECT rid, 'ZC' || cityname, 1 FROM base WHERE coalesce(regexp_matches(cityname, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
UNION ALL SELECT c.rid, unnest(list_filter(n.areas, lambda x: x IS NOT NULL AND x <> '')) AS tag, 1 AS weight
FROM cells c JOIN new_cache n ON c.in_box AND n.geohash = c.cell
), merged AS (
  SELECT l.c AS profile_id, t.tag, CAST(count(*) AS BIGINT) AS weight
  FROM tags t JOIN idrows r ON r.rid = t.rid JOIN lab l ON l.id = r.anchor
  GROUP BY l.c, t.tag
), profiles AS (
  SELECT profile_id, tag, CAST(sum(weight) AS BIGINT) AS weight FROM (
    SELECT profile_id, tag, weight FROM merged
    UNION ALL SELECT c, id, 0 FROM lab
  ) GROUP BY profile_id, tag
)
SELECT profile_id, tag, weight FROM merged
