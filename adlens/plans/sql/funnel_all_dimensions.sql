-- All seven funnel reports as one long table.
WITH dict_lines AS (
  SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines
), dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM dict_lines WHERE len(f) >= 5 GROUP BY f[5]
), named AS (
  SELECT a.*, CASE WHEN a.appname IN ('其他', '未知') THEN dict.appname ELSE a.appname END AS resolved
  FROM adlog a LEFT JOIN dict ON a.appid = dict.appid
), keyed AS (
  SELECT 'location' AS dimension, provincename AS key1, cityname AS key2, * FROM named
  UNION ALL SELECT 'carrier', CASE WHEN ispname IN ('电信', '移动', '联通') THEN ispname ELSE '其他' END, NULL, * FROM named
  UNION ALL SELECT 'network', CASE WHEN networkmannername IN ('2G', '3G', '4G', 'Wifi') THEN networkmannername ELSE '其他' END, NULL, * FROM named
  UNION ALL SELECT 'device', CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END, NULL, * FROM named
  UNION ALL SELECT 'os', CASE client WHEN 1 THEN 'Android' WHEN 2 THEN 'IOS' ELSE '其他' END, NULL, * FROM named
  UNION ALL SELECT 'platform', CAST(adplatformproviderid AS VARCHAR), NULL, * FROM named
  UNION ALL SELECT 'app', resolved, NULL, * FROM named WHERE resolved IS NOT NULL
)
SELECT dimension, key1, key2,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS BIGINT) AS org_num,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS BIGINT) AS val_num,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_num,
  CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS bid_num,
  CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT) AS bidwin_num,
  CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS BIGINT) AS show_num,
  CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS BIGINT) AS click_num,
  coalesce(sum(winprice / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS ad_consume,
  coalesce(sum(adpayment / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS ad_cost
FROM keyed
GROUP BY dimension, key1, key2
