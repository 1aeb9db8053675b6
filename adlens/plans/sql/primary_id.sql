-- The first non-blank identifier with its long prefix.
SELECT sessionid, coalesce(
    CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM: ' || imei END,
    CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MAC: ' || mac END,
    CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OP: ' || openudid END,
    CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'Android: ' || androidid END,
    CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDFA: ' || idfa END,
    CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM5: ' || imeimd5 END,
    CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MAC5: ' || macmd5 END,
    CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OP5: ' || openudidmd5 END,
    CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'Android5: ' || androididmd5 END,
    CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDFA5: ' || idfamd5 END,
    CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IMsha1: ' || imeisha1 END,
    CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MACsha1: ' || macsha1 END,
    CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OPsha1: ' || openudidsha1 END,
    CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'Androidsha1: ' || androididsha1 END,
    CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDFAsha1: ' || idfasha1 END
  ) AS primary_id
FROM adlog
