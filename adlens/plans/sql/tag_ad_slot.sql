-- Ad slot type code and name tags.
SELECT sessionid, 'LC' || printf('%02d', adspacetype) AS tag, 1 AS weight FROM adlog WHERE adspacetype > 0
UNION ALL SELECT sessionid, 'LN' || adspacetypename, 1 FROM adlog WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
