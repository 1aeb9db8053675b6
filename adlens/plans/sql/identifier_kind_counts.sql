-- Rows and distinct values per identifier kind.
WITH v AS (
  SELECT 'IM' AS kind, imei AS v FROM adlog WHERE coalesce(regexp_matches(imei, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'MC' AS kind, mac AS v FROM adlog WHERE coalesce(regexp_matches(mac, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'OD' AS kind, openudid AS v FROM adlog WHERE coalesce(regexp_matches(openudid, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'AD' AS kind, androidid AS v FROM adlog WHERE coalesce(regexp_matches(androidid, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'ID' AS kind, idfa AS v FROM adlog WHERE coalesce(regexp_matches(idfa, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'IMM' AS kind, imeimd5 AS v FROM adlog WHERE coalesce(regexp_matches(imeimd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'MCM' AS kind, macmd5 AS v FROM adlog WHERE coalesce(regexp_matches(macmd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'ODM' AS kind, openudidmd5 AS v FROM adlog WHERE coalesce(regexp_matches(openudidmd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'ADM' AS kind, androididmd5 AS v FROM adlog WHERE coalesce(regexp_matches(androididmd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'IDM' AS kind, idfamd5 AS v FROM adlog WHERE coalesce(regexp_matches(idfamd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'IMS' AS kind, imeisha1 AS v FROM adlog WHERE coalesce(regexp_matches(imeisha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'MCS' AS kind, macsha1 AS v FROM adlog WHERE coalesce(regexp_matches(macsha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'ODS' AS kind, openudidsha1 AS v FROM adlog WHERE coalesce(regexp_matches(openudidsha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'ADS' AS kind, androididsha1 AS v FROM adlog WHERE coalesce(regexp_matches(androididsha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT 'IDS' AS kind, idfasha1 AS v FROM adlog WHERE coalesce(regexp_matches(idfasha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
), k(kind) AS (
  SELECT 'IM'
  UNION ALL SELECT 'MC'
  UNION ALL SELECT 'OD'
  UNION ALL SELECT 'AD'
  UNION ALL SELECT 'ID'
  UNION ALL SELECT 'IMM'
  UNION ALL SELECT 'MCM'
  UNION ALL SELECT 'ODM'
  UNION ALL SELECT 'ADM'
  UNION ALL SELECT 'IDM'
  UNION ALL SELECT 'IMS'
  UNION ALL SELECT 'MCS'
  UNION ALL SELECT 'ODS'
  UNION ALL SELECT 'ADS'
  UNION ALL SELECT 'IDS'
)
SELECT k.kind, CAST(coalesce(count(v.v), 0) AS BIGINT) AS n_rows, CAST(count(DISTINCT v.v) AS BIGINT) AS n_distinct
FROM k LEFT JOIN v ON v.kind = k.kind GROUP BY k.kind
