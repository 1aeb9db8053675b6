from adlens.operators import tags as T
from adlens.schema import AD_LOG_SCHEMA

BASE = {name: None for name in AD_LOG_SCHEMA.fieldNames()}


def _log(spark, rows):
    full = [{**BASE, **r} for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in AD_LOG_SCHEMA.fieldNames()) for r in full], AD_LOG_SCHEMA)


def _tags(df, taggers, stop=None):
    return sorted((r.sessionid, r.tag) for r in T.apply_taggers(df, taggers, stopwords=stop).collect())


def test_ad_slot(spark):
    df = _log(spark, [
        {"sessionid": "a", "adspacetype": 3, "adspacetypename": "banner"},
        {"sessionid": "b", "adspacetype": 12, "adspacetypename": "\t"},
        {"sessionid": "c", "adspacetype": 123},
        {"sessionid": "d", "adspacetype": 0, "adspacetypename": " "},
    ])
    assert _tags(df, [T.ad_slot_tagger()]) == [
        ("a", "LC03"), ("a", "LNbanner"), ("b", "LC12"), ("c", "LC123"), ("d", "LN "),
    ]


def test_app_names_resolve_through_dictionary(spark):
    d = spark.createDataFrame([("a1", "News"), ("a2", "Two")], "appid string, appname string")
    df = _log(spark, [
        {"sessionid": "a", "appid": "a1", "appname": "未知"},
        {"sessionid": "b", "appid": "zz", "appname": "其他"},
        {"sessionid": "c", "appid": "a2", "appname": ""},
        {"sessionid": "d", "appid": "a2", "appname": "Own"},
    ])
    assert _tags(df, [T.app_tagger(d)]) == [("a", "APPNews"), ("d", "APPOwn")]


def test_channel_device_location(spark):
    df = _log(spark, [
        {"sessionid": "a", "adplatformproviderid": 0, "client": 3, "networkmannername": "WIFI",
         "ispname": "联通", "provincename": "North", "cityname": "\t"},
        {"sessionid": "b", "client": None, "networkmannername": "4G", "ispname": None,
         "provincename": "　", "cityname": "Town"},
    ])
    got = _tags(df, [T.channel_tagger(), T.device_tagger(), T.location_tagger()])
    assert got == sorted([
        ("a", "CN0"), ("a", "D00010003"), ("a", "D00020005"), ("a", "D00030002"), ("a", "ZPNorth"),
        ("b", "CN0"), ("b", "D00010004"), ("b", "D00020002"), ("b", "D00030004"), ("b", "ZCTown"),
    ])


def test_keywords_length_and_stop_words(spark):
    stop = spark.createDataFrame([("the",), ("Car",)], "word string")
    df = _log(spark, [
        {"sessionid": "a", "keywords": "ab|abc|abc|the|abcdefgh|abcdefghi"},
        {"sessionid": "b", "keywords": "car |CAR|Car||电视剧集|😀😀😀"},
        {"sessionid": "c", "keywords": None},
    ])
    assert _tags(df, [T.keyword_tagger()], stop) == [
        ("a", "Kabc"), ("a", "Kabc"), ("a", "Kabcdefgh"),
        ("b", "KCAR"), ("b", "Kcar "), ("b", "K电视剧集"), ("b", "K😀😀😀"),
    ]


def test_keyword_tagger_needs_stop_words(spark):
    import pytest

    with pytest.raises(ValueError):
        T.apply_taggers(_log(spark, [{"sessionid": "a"}]), [T.keyword_tagger()])


def test_all_families_in_one_bag(spark):
    d = spark.createDataFrame([("a1", "News")], "appid string, appname string")
    cache = spark.createDataFrame([("wx4ew8q6", ["A", "", None, "B"])], "geohash string, areas array<string>")
    stop = spark.createDataFrame([("the",)], "word string")
    df = _log(spark, [
        {"sessionid": "a", "adspacetype": 1, "appid": "a1", "appname": "未知", "keywords": "the|tvshow",
         "adplatformproviderid": 100001, "client": 1, "networkmannername": "Wifi", "ispname": "移动",
         "provincename": "P", "cityname": "C", "long": "116.310003", "lat": "39.991957"},
        {"sessionid": "b", "long": "10.40744", "lat": "57.64911"},
    ])
    got = _tags(df, T.standard_taggers(d, cache), stop)
    assert got == sorted([
        ("a", "LC01"), ("a", "APPNews"), ("a", "Ktvshow"), ("a", "CN100001"), ("a", "D00010001"),
        ("a", "D00020001"), ("a", "D00030001"), ("a", "ZPP"), ("a", "ZCC"), ("a", "A"), ("a", "B"),
        ("b", "CN0"), ("b", "D00010004"), ("b", "D00020005"), ("b", "D00030004"),
    ])
