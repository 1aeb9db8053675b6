-- Report buckets of every ad log row.
SELECT sessionid,
  CASE WHEN ispname IN ('电信', '移动', '联通') THEN ispname ELSE '其他' END AS carrier,
  CASE WHEN networkmannername IN ('2G', '3G', '4G', 'Wifi') THEN networkmannername ELSE '其他' END AS network,
  CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device,
  CASE client WHEN 1 THEN 'Android' WHEN 2 THEN 'IOS' ELSE '其他' END AS os
FROM adlog
