-- The typed ad log from raw lines of at least 85 fields: ints as plain ASCII
-- digits in range, doubles finite, else 0; text untouched.
WITH lines AS (
  SELECT string_split(value, ',') AS f FROM adlog_lines WHERE len(string_split(value, ',')) >= 85
)
SELECT
  f[1] AS "sessionid",
  CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[2] AS INTEGER), 0) ELSE 0 END AS advertisersid,
  CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[3] AS INTEGER), 0) ELSE 0 END AS adorderid,
  CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[4] AS INTEGER), 0) ELSE 0 END AS adcreativeid,
  CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[5] AS INTEGER), 0) ELSE 0 END AS adplatformproviderid,
  f[6] AS "sdkversion",
  f[7] AS "adplatformkey",
  CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[8] AS INTEGER), 0) ELSE 0 END AS putinmodeltype,
  CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[9] AS INTEGER), 0) ELSE 0 END AS requestmode,
  CASE WHEN isfinite(TRY_CAST(f[10] AS DOUBLE)) THEN TRY_CAST(f[10] AS DOUBLE) ELSE 0.0 END AS adprice,
  CASE WHEN isfinite(TRY_CAST(f[11] AS DOUBLE)) THEN TRY_CAST(f[11] AS DOUBLE) ELSE 0.0 END AS adppprice,
  f[12] AS "requestdate",
  f[13] AS "ip",
  f[14] AS "appid",
  f[15] AS "appname",
  f[16] AS "uuid",
  f[17] AS "device",
  CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[18] AS INTEGER), 0) ELSE 0 END AS client,
  f[19] AS "osversion",
  f[20] AS "density",
  CASE WHEN regexp_full_match(f[21], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[21] AS INTEGER), 0) ELSE 0 END AS pw,
  CASE WHEN regexp_full_match(f[22], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[22] AS INTEGER), 0) ELSE 0 END AS ph,
  f[23] AS "long",
  f[24] AS "lat",
  f[25] AS "provincename",
  f[26] AS "cityname",
  CASE WHEN regexp_full_match(f[27], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[27] AS INTEGER), 0) ELSE 0 END AS ispid,
  f[28] AS "ispname",
  CASE WHEN regexp_full_match(f[29], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[29] AS INTEGER), 0) ELSE 0 END AS networkmannerid,
  f[30] AS "networkmannername",
  CASE WHEN regexp_full_match(f[31], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[31] AS INTEGER), 0) ELSE 0 END AS iseffective,
  CASE WHEN regexp_full_match(f[32], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[32] AS INTEGER), 0) ELSE 0 END AS isbilling,
  CASE WHEN regexp_full_match(f[33], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[33] AS INTEGER), 0) ELSE 0 END AS adspacetype,
  f[34] AS "adspacetypename",
  CASE WHEN regexp_full_match(f[35], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[35] AS INTEGER), 0) ELSE 0 END AS devicetype,
  CASE WHEN regexp_full_match(f[36], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[36] AS INTEGER), 0) ELSE 0 END AS processnode,
  CASE WHEN regexp_full_match(f[37], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[37] AS INTEGER), 0) ELSE 0 END AS apptype,
  f[38] AS "district",
  CASE WHEN regexp_full_match(f[39], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[39] AS INTEGER), 0) ELSE 0 END AS paymode,
  CASE WHEN regexp_full_match(f[40], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[40] AS INTEGER), 0) ELSE 0 END AS isbid,
  CASE WHEN isfinite(TRY_CAST(f[41] AS DOUBLE)) THEN TRY_CAST(f[41] AS DOUBLE) ELSE 0.0 END AS bidprice,
  CASE WHEN isfinite(TRY_CAST(f[42] AS DOUBLE)) THEN TRY_CAST(f[42] AS DOUBLE) ELSE 0.0 END AS winprice,
  CASE WHEN regexp_full_match(f[43], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[43] AS INTEGER), 0) ELSE 0 END AS iswin,
  f[44] AS "cur",
  CASE WHEN isfinite(TRY_CAST(f[45] AS DOUBLE)) THEN TRY_CAST(f[45] AS DOUBLE) ELSE 0.0 END AS rate,
  CASE WHEN isfinite(TRY_CAST(f[46] AS DOUBLE)) THEN TRY_CAST(f[46] AS DOUBLE) ELSE 0.0 END AS cnywinprice,
  f[47] AS "imei",
  f[48] AS "mac",
  f[49] AS "idfa",
  f[50] AS "openudid",
  f[51] AS "androidid",
  f[52] AS "rtbprovince",
  f[53] AS "rtbcity",
  f[54] AS "rtbdistrict",
  f[55] AS "rtbstreet",
  f[56] AS "storeurl",
  f[57] AS "realip",
  CASE WHEN regexp_full_match(f[58], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[58] AS INTEGER), 0) ELSE 0 END AS isqualityapp,
  CASE WHEN isfinite(TRY_CAST(f[59] AS DOUBLE)) THEN TRY_CAST(f[59] AS DOUBLE) ELSE 0.0 END AS bidfloor,
  CASE WHEN regexp_full_match(f[60], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[60] AS INTEGER), 0) ELSE 0 END AS aw,
  CASE WHEN regexp_full_match(f[61], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[61] AS INTEGER), 0) ELSE 0 END AS ah,
  f[62] AS "imeimd5",
  f[63] AS "macmd5",
  f[64] AS "idfamd5",
  f[65] AS "openudidmd5",
  f[66] AS "androididmd5",
  f[67] AS "imeisha1",
  f[68] AS "macsha1",
  f[69] AS "idfasha1",
  f[70] AS "openudidsha1",
  f[71] AS "androididsha1",
  f[72] AS "uuidunknow",
  f[73] AS "userid",
  CASE WHEN regexp_full_match(f[74], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[74] AS INTEGER), 0) ELSE 0 END AS iptype,
  CASE WHEN isfinite(TRY_CAST(f[75] AS DOUBLE)) THEN TRY_CAST(f[75] AS DOUBLE) ELSE 0.0 END AS initbidprice,
  CASE WHEN isfinite(TRY_CAST(f[76] AS DOUBLE)) THEN TRY_CAST(f[76] AS DOUBLE) ELSE 0.0 END AS adpayment,
  CASE WHEN isfinite(TRY_CAST(f[77] AS DOUBLE)) THEN TRY_CAST(f[77] AS DOUBLE) ELSE 0.0 END AS agentrate,
  CASE WHEN isfinite(TRY_CAST(f[78] AS DOUBLE)) THEN TRY_CAST(f[78] AS DOUBLE) ELSE 0.0 END AS lomarkrate,
  CASE WHEN isfinite(TRY_CAST(f[79] AS DOUBLE)) THEN TRY_CAST(f[79] AS DOUBLE) ELSE 0.0 END AS adxrate,
  f[80] AS "title",
  f[81] AS "keywords",
  f[82] AS "tagid",
  f[83] AS "callbackdate",
  f[84] AS "channelid",
  CASE WHEN regexp_full_match(f[85], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[85] AS INTEGER), 0) ELSE 0 END AS mediatype
FROM lines
