"""Column layout of the ad log.

The raw log line carries 85 comma-separated fields in a fixed order; the typed
log keeps the same names and order. Three value types occur: text, 32-bit
integers and doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 ad-log fields in their on-the-wire order, with their stored types
# ("s" text, "i" int, "d" double).
AD_LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "s"), ("advertisersid", "i"), ("adorderid", "i"), ("adcreativeid", "i"),
    ("adplatformproviderid", "i"), ("sdkversion", "s"), ("adplatformkey", "s"),
    ("putinmodeltype", "i"), ("requestmode", "i"), ("adprice", "d"), ("adppprice", "d"),
    ("requestdate", "s"), ("ip", "s"), ("appid", "s"), ("appname", "s"), ("uuid", "s"),
    ("device", "s"), ("client", "i"), ("osversion", "s"), ("density", "s"), ("pw", "i"),
    ("ph", "i"), ("long", "s"), ("lat", "s"), ("provincename", "s"), ("cityname", "s"),
    ("ispid", "i"), ("ispname", "s"), ("networkmannerid", "i"), ("networkmannername", "s"),
    ("iseffective", "i"), ("isbilling", "i"), ("adspacetype", "i"), ("adspacetypename", "s"),
    ("devicetype", "i"), ("processnode", "i"), ("apptype", "i"), ("district", "s"),
    ("paymode", "i"), ("isbid", "i"), ("bidprice", "d"), ("winprice", "d"), ("iswin", "i"),
    ("cur", "s"), ("rate", "d"), ("cnywinprice", "d"), ("imei", "s"), ("mac", "s"),
    ("idfa", "s"), ("openudid", "s"), ("androidid", "s"), ("rtbprovince", "s"),
    ("rtbcity", "s"), ("rtbdistrict", "s"), ("rtbstreet", "s"), ("storeurl", "s"),
    ("realip", "s"), ("isqualityapp", "i"), ("bidfloor", "d"), ("aw", "i"), ("ah", "i"),
    ("imeimd5", "s"), ("macmd5", "s"), ("idfamd5", "s"), ("openudidmd5", "s"),
    ("androididmd5", "s"), ("imeisha1", "s"), ("macsha1", "s"), ("idfasha1", "s"),
    ("openudidsha1", "s"), ("androididsha1", "s"), ("uuidunknow", "s"), ("userid", "s"),
    ("iptype", "i"), ("initbidprice", "d"), ("adpayment", "d"), ("agentrate", "d"),
    ("lomarkrate", "d"), ("adxrate", "d"), ("title", "s"), ("keywords", "s"), ("tagid", "s"),
    ("callbackdate", "s"), ("channelid", "s"), ("mediatype", "i"),
]

N_FIELDS = len(AD_LOG_FIELDS)

_SPARK_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}

AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in AD_LOG_FIELDS]
)

TAG_SCHEMA = "sessionid string, tag string, weight int"

# Declared layouts of the input tables, so reads need no schema inference.
TABLE_SCHEMAS: dict[str, T.StructType | str] = {
    "adlog": AD_LOG_SCHEMA,
    "adlog_lines": "value string",
    "app_dict_lines": "line_no bigint, value string",
    "stopword_lines": "value string",
    "app_lookup": "appid string, appname string",
    "area_cache": "geohash string, areas array<string>",
    "geo_responses": "request_id bigint, location string, body string",
    "geo_reply_lines": "line_no bigint, value string",
    "graph_nodes": "id bigint, name string, age int",
    "graph_links": "src bigint, dst bigint, attr int",
}
