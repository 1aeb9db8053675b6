-- Province and city tags.
SELECT sessionid, 'ZP' || provincename AS tag, 1 AS weight FROM adlog WHERE coalesce(regexp_matches(provincename, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
UNION ALL SELECT sessionid, 'ZC' || cityname, 1 FROM adlog WHERE coalesce(regexp_matches(cityname, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
