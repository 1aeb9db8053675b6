-- Funnel per province and city straight from raw lines: lines of at least 85
-- fields, ints as plain ASCII digits in range, doubles finite, else 0.
WITH lines AS (
  SELECT string_split(value, ',') AS f FROM adlog_lines WHERE len(string_split(value, ',')) >= 85
), typed AS (
  SELECT f[25] AS provincename, f[26] AS cityname,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[9] AS INTEGER), 0) ELSE 0 END AS requestmode,
    CASE WHEN regexp_full_match(f[36], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[36] AS INTEGER), 0) ELSE 0 END AS processnode,
    CASE WHEN regexp_full_match(f[31], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[31] AS INTEGER), 0) ELSE 0 END AS iseffective,
    CASE WHEN regexp_full_match(f[32], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[32] AS INTEGER), 0) ELSE 0 END AS isbilling,
    CASE WHEN regexp_full_match(f[40], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[40] AS INTEGER), 0) ELSE 0 END AS isbid,
    CASE WHEN regexp_full_match(f[43], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[43] AS INTEGER), 0) ELSE 0 END AS iswin,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[3] AS INTEGER), 0) ELSE 0 END AS adorderid,
    CASE WHEN isfinite(TRY_CAST(f[42] AS DOUBLE)) THEN TRY_CAST(f[42] AS DOUBLE) ELSE 0.0 END AS winprice,
    CASE WHEN isfinite(TRY_CAST(f[76] AS DOUBLE)) THEN TRY_CAST(f[76] AS DOUBLE) ELSE 0.0 END AS adpayment
  FROM lines
)
SELECT provincename, cityname,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS BIGINT) AS org_num,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS BIGINT) AS val_num,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_num,
  CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS bid_num,
  CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT) AS bidwin_num,
  CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS BIGINT) AS show_num,
  CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS BIGINT) AS click_num,
  coalesce(sum(winprice / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS ad_consume,
  coalesce(sum(adpayment / 1000.0) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS ad_cost
FROM typed GROUP BY provincename, cityname
