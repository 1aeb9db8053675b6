-- Resolved app name tags.
WITH dict_lines AS (
  SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines
), dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname FROM dict_lines WHERE len(f) >= 5 GROUP BY f[5]
)
SELECT sessionid, 'APP' || name AS tag, 1 AS weight FROM (
  SELECT a.sessionid, CASE WHEN a.appname IN ('其他', '未知') THEN dict.appname ELSE a.appname END AS name
  FROM adlog a LEFT JOIN dict ON a.appid = dict.appid
) WHERE coalesce(regexp_matches(name, '[^\t\n\v\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
