-- Rows with some identifier neither null nor ''.
SELECT sessionid, imei, mac, openudid, androidid, idfa, imeimd5, macmd5, openudidmd5,
  androididmd5, idfamd5, imeisha1, macsha1, openudidsha1, androididsha1, idfasha1
FROM adlog
WHERE coalesce(imei <> '' OR mac <> '' OR openudid <> '' OR androidid <> '' OR idfa <> ''
  OR imeimd5 <> '' OR macmd5 <> '' OR openudidmd5 <> '' OR androididmd5 <> '' OR idfamd5 <> ''
  OR imeisha1 <> '' OR macsha1 <> '' OR openudidsha1 <> '' OR androididsha1 <> '' OR idfasha1 <> '', false)
