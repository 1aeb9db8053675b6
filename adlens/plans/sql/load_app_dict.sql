-- The app dictionary, last line winning per id.
WITH dict_lines AS (
  SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines
), dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM dict_lines WHERE len(f) >= 5 GROUP BY f[5]
)
SELECT appid, appname FROM dict
