-- Placeholder app names replaced from the dictionary.
WITH dict_lines AS (
  SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines
), dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM dict_lines WHERE len(f) >= 5 GROUP BY f[5]
)
SELECT a.sessionid, a.appid, a.appname,
  CASE WHEN a.appname IN ('其他', '未知') THEN dict.appname ELSE a.appname END AS resolved_name
FROM adlog a LEFT JOIN dict ON a.appid = dict.appid
