import json

from pyspark.sql import functions as F

from adlens.functions.geohash import with_geohash
from adlens.operators import areas as A
from adlens.operators.pois import poi_area_counts, poi_type_counts
from adlens.sources import geo as G


def test_geohash_examples(spark):
    pts = spark.createDataFrame(
        [(116.310003, 39.991957), (10.40744, 57.64911), (135.0, 45.0), (0.0, 0.0), (180.0, 90.0), (181.0, 0.0)],
        "lon double, lat double",
    )
    got = [r.geohash for r in with_geohash(pts, "lon", "lat").collect()]
    assert got == ["wx4ew8q6", "u4pruydq", "z0000000", "s0000000", "zzzzzzzz", None]


def _bisect(lon, lat, chars=8):
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    bits, out, even = [], "", True
    while len(out) < chars:
        axis, v = (0, lon) if even else (1, lat)
        mid = (lo[axis] + hi[axis]) / 2
        if v >= mid:
            bits.append(1)
            lo[axis] = mid
        else:
            bits.append(0)
            hi[axis] = mid
        even = not even
        if len(bits) == 5:
            out += alphabet[int("".join(map(str, bits)), 2)]
            bits = []
    return out


def test_geohash_matches_bisection(spark):
    import random

    rnd = random.Random(7)
    pts = [(rnd.uniform(-179.9, 179.9), rnd.uniform(-89.9, 89.9)) for _ in range(300)]
    pts += [(73.0, 3.0), (135.0, 54.0), (-0.000001, 0.000001)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = [(r.lon, r.lat, r.geohash) for r in with_geohash(df, "lon", "lat").collect()]
    assert all(g == _bisect(lon, lat) for lon, lat, g in got)


def test_box_is_inclusive_and_bad_text_is_outside(spark):
    df = spark.createDataFrame(
        [("a", "73", "3"), ("b", "135", "54"), ("c", "72.99", "30"), ("d", "x", "30"), ("e", " 100 ", "30")],
        "sessionid string, long string, lat string",
    )
    assert sorted(r.sessionid for r in A.filter_bbox(df).collect()) == ["a", "b", "e"]


def _reply(rid, status="1", areas=None, pois=None, regeocode=True, location="116.310003,39.991957"):
    # A geocoder reply made up for the tests, in the shape of the real replies.
    body = {"status": status, "info": "OK"}
    if regeocode:
        body["regeocode"] = {
            "formatted_address": "somewhere",
            "addressComponent": {"businessAreas": areas if areas is not None else []},
            "pois": pois if pois is not None else [],
        }
    return (rid, location, json.dumps(body, ensure_ascii=False))


SCHEMA = "request_id bigint, location string, body string"


def test_reply_validity_and_areas(spark):
    rows = [
        _reply(1, areas=[[], {"name": "A", "id": "1"}, {"name": []}, {"name": "B"}]),
        _reply(2, status="0", areas=[{"name": "X"}]),
        _reply(3, regeocode=False),
        # A body cut off on purpose, made up for the test.
        (4, "1,1", '{"status":"1","regeocode":{"pois":[{"na'),
        (5, "1,1", '{"status":1,"regeocode":{}}'),
        (6, "1,1", '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[[]]}}}'),
        (7, "1,1", '{"regeocode":{"formatted_address":"x"}}'),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.request_id: r.areas for r in G.business_areas(df).collect()}
    assert got == {1: ["A", "B"], 6: []}
    summary = {r.request_id: (r.n_pois, r.n_areas, r.formatted_address) for r in G.reply_summary(df).collect()}
    assert summary == {1: (0, 3, "somewhere"), 6: (0, 0, None)}


def test_pois_and_counts(spark):
    pois1 = [{"name": "p", "businessarea": "A", "type": "edu;school;school"}, {"businessarea": "A", "type": []},
             "not an object", {"businessarea": [], "type": "a|b;"}]
    pois2 = [{"name": "q", "businessarea": "B"}]
    df = spark.createDataFrame(
        [_reply(1, pois=pois1), _reply(2, pois=pois2), _reply(3, status="0", pois=pois2)], SCHEMA
    )
    flat = sorted((r.request_id, r.position, r.name, r.businessarea, r.type) for r in G.flatten_pois(df).collect())
    assert flat == [
        (1, 0, "p", "A", "edu;school;school"), (1, 1, None, "A", "[]"), (1, 3, None, "[]", "a|b;"),
        (2, 0, "q", "B", None),
    ]
    areas = [(r.businessarea, r.n) for r in poi_area_counts(df).collect()]
    assert areas == [("B", 1), ("A", 2)]
    types = [(r.label, r.n) for r in poi_type_counts(df).collect()]
    assert [n for _, n in types] == sorted(n for _, n in types)
    assert dict(types) == {"type：edu": 1, "type：school": 2, "type：[]": 1, "type：a|b": 1}


def test_refresh_resolves_once_and_is_idempotent(spark):
    log = spark.createDataFrame(
        [("116.310003", "39.991957"), ("116.310004", "39.991958"), ("120.0", "30.0"), ("100", "20"),
         ("10", "10"), ("0", "0")],
        "long string, lat string",
    )
    cache = spark.createDataFrame(
        [("wtm6dtm6", None), ("zzzzzzzz", ["kept"])], "geohash string, areas array<string>"
    )
    replies = spark.createDataFrame(
        [
            _reply(10, areas=[{"name": "A"}], location="116.310003, 39.991957"),
            _reply(11, areas=[{"name": "late"}], location="116.310004,39.991958"),
            _reply(12, status="0", areas=[{"name": "F"}], location="120.0,30.0"),
            _reply(13, areas=[], location="100,20"),
            _reply(14, areas=[{"name": "bad"}], location="x,20"),
        ],
        SCHEMA,
    )
    need = {r.geohash: (r.lon, r.lat, r.n_rows) for r in A.cells_to_resolve(log, cache).collect()}
    assert need == {
        "wx4ew8q6": (116.310003, 39.991957, 2),
        "wtm6dtm6": (120.0, 30.0, 1),
        "w5x1g8cu": (100.0, 20.0, 1),
    }
    fresh = A.refresh_area_cache(log, cache, replies)
    got = {r.geohash: r.areas for r in fresh.collect()}
    assert got == {"wx4ew8q6": ["A"], "zzzzzzzz": ["kept"], "wtm6dtm6": None, "w5x1g8cu": []}
    again = {r.geohash: r.areas for r in A.refresh_area_cache(log, fresh, replies).collect()}
    assert again == got
    cov = A.area_coverage(log, fresh).first()
    assert (cov.n_rows, cov.n_untagged) == (6, 4)


def test_unanswered_cells_are_the_cells_to_resolve(spark, data_root):
    from adlens.plans import geo

    d = f"{data_root}/odd"
    hits = geo.area_cache_hit_rate(spark, d).collect()
    assert len({r.geohash for r in hits}) == len(hits)
    unanswered = {r.geohash: r.n_rows for r in hits if not r.answered}
    to_resolve = {r.geohash: r.n_rows for r in geo.cells_to_resolve(spark, d).collect()}
    assert unanswered == to_resolve
