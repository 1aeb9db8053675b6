-- Nine funnel measures per carrier bucket.
SELECT CASE WHEN ispname IN ('电信', '移动', '联通') THEN ispname ELSE '其他' END AS ispname,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS BIGINT) AS org_num,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS BIGINT) AS val_num,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_num,
  CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS bid_num,
  CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT) AS bidwin_num,
  CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS BIGINT) AS show_num,
  CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS BIGINT) AS click_num,
  coalesce(sum(winprice / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS ad_consume,
  coalesce(sum(adpayment / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS ad_cost
FROM adlog
GROUP BY 1
