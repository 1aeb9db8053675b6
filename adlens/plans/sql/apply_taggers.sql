-- Ad slot, channel, device and location tags together.
SELECT sessionid, 'LC' || printf('%02d', adspacetype) AS tag, 1 AS weight FROM adlog WHERE adspacetype > 0
UNION ALL SELECT sessionid, 'LN' || adspacetypename, 1 FROM adlog WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
UNION ALL SELECT sessionid, 'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR) AS tag, 1 AS weight FROM adlog
UNION ALL SELECT sessionid, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END AS tag, 1 AS weight FROM adlog
UNION ALL SELECT sessionid, CASE networkmannername WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002' WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END, 1 FROM adlog
UNION ALL SELECT sessionid, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END, 1 FROM adlog
UNION ALL SELECT sessionid, 'ZP' || provincename AS tag, 1 AS weight FROM adlog WHERE coalesce(regexp_matches(provincename, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
UNION ALL SELECT sessionid, 'ZC' || cityname, 1 FROM adlog WHERE coalesce(regexp_matches(cityname, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
