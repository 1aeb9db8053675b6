-- Grand totals of the seven funnel reports and whether each equals the location report's.
WITH dict_lines AS (
  SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines
), dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname FROM dict_lines WHERE len(f) >= 5 GROUP BY f[5]
), named AS (
  SELECT a.*, CASE WHEN a.appname IN ('其他', '未知') THEN dict.appname ELSE a.appname END AS resolved
  FROM adlog a LEFT JOIN dict ON a.appid = dict.appid
), keyed AS (
  SELECT 'location' AS report, NULL AS k, * FROM named
  UNION ALL SELECT 'carrier', CASE WHEN ispname IN ('电信', '移动', '联通') THEN ispname ELSE '其他' END, * FROM named
  UNION ALL SELECT 'network', CASE WHEN networkmannername IN ('2G', '3G', '4G', 'Wifi') THEN networkmannername ELSE '其他' END, * FROM named
  UNION ALL SELECT 'device', CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END, * FROM named
  UNION ALL SELECT 'os', CASE client WHEN 1 THEN 'Android' WHEN 2 THEN 'IOS' ELSE '其他' END, * FROM named
  UNION ALL SELECT 'platform', CAST(adplatformproviderid AS VARCHAR), * FROM named
  UNION ALL SELECT 'app', resolved, * FROM named WHERE resolved IS NOT NULL
), totals AS (
  SELECT report,
    CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS BIGINT) AS org_num,
    CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS BIGINT) AS val_num,
    CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_num,
    CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS bid_num,
    CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT) AS bidwin_num,
    CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS BIGINT) AS show_num,
    CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS BIGINT) AS click_num,
    coalesce(sum(winprice / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS ad_consume,
    coalesce(sum(adpayment / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS ad_cost
  FROM keyed GROUP BY report
), groups AS (
  SELECT report, CAST(count(*) AS BIGINT) AS n_groups FROM (
    SELECT DISTINCT report, provincename, cityname, CASE WHEN report = 'location' THEN NULL ELSE k END AS k2
    FROM (SELECT report, k, CASE WHEN report = 'location' THEN provincename END AS provincename,
                 CASE WHEN report = 'location' THEN cityname END AS cityname FROM keyed)
  ) GROUP BY report
), loc AS (
  SELECT * FROM totals WHERE report = 'location'
)
SELECT t.report, g.n_groups, t.org_num, t.val_num, t.ad_num, t.bid_num, t.bidwin_num, t.show_num, t.click_num,
  t.ad_consume, t.ad_cost,
  t.org_num = l.org_num AND t.val_num = l.val_num AND t.ad_num = l.ad_num AND t.bid_num = l.bid_num
    AND t.bidwin_num = l.bidwin_num AND t.show_num = l.show_num AND t.click_num = l.click_num
    AND abs(t.ad_consume - l.ad_consume) <= 1e-9 * greatest(abs(t.ad_consume), abs(l.ad_consume), 1.0)
    AND abs(t.ad_cost - l.ad_cost) <= 1e-9 * greatest(abs(t.ad_cost), abs(l.ad_cost), 1.0) AS matches_location
FROM totals t JOIN groups g ON g.report = t.report CROSS JOIN loc l
