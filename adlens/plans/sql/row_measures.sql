-- The nine funnel measures of every ad log row.
SELECT sessionid,
  CAST(requestmode = 1 AND processnode >= 1 AS INTEGER) AS org_num,
  CAST(requestmode = 1 AND processnode >= 2 AS INTEGER) AS val_num,
  CAST(requestmode = 1 AND processnode = 3 AS INTEGER) AS ad_num,
  CAST(iseffective = 1 AND isbilling = 1 AND isbid = 1 AS INTEGER) AS bid_num,
  CAST(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 AS INTEGER) AS bidwin_num,
  CAST(requestmode = 2 AND iseffective = 1 AS INTEGER) AS show_num,
  CAST(requestmode = 3 AND iseffective = 1 AS INTEGER) AS click_num,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 ELSE 0.0 END AS ad_consume,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 ELSE 0.0 END AS ad_cost
FROM adlog
