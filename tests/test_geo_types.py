"""Geocoder replies keep their JSON types. All replies here are made up for the test."""

from adlens.sources.geo import business_areas, flatten_pois, reply_summary


def _reply(regeocode: str, status: str = '"1"') -> str:
    return f'{{"status": {status}, "regeocode": {regeocode}}}'


def _rows(spark, *bodies):
    return spark.createDataFrame([(i, "1,2", b) for i, b in enumerate(bodies)], "request_id long, location string, body string")


def test_only_one_json_object_is_a_reply(spark):
    good = _reply('{"pois": []}')
    bodies = [good, good + " trailing", good + good, good + "," + good, good.replace('"', "'"), _reply('"{\\"pois\\": []}"'), _reply("{}"), _reply("[]"), good[:-3], None, "[]", "5", good + "]", good + '] "x', good + ', 1] 2']
    assert [r.request_id for r in reply_summary(_rows(spark, *bodies)).collect()] == [0]


def test_status_is_a_whole_number_other_than_zero(spark):
    kinds = ['"1"', "1", '"-7"', '"0"', "0", "true", '"x"', "null", "[1]", '"1.5"']
    found = reply_summary(_rows(spark, *[_reply('{"a": 1}', k) for k in kinds])).collect()
    assert sorted(r.request_id for r in found) == [0, 1, 2]


def test_address_is_a_string_or_null(spark):
    values = ['"[North] road"', '"{x"', "123", "[]", "null"]
    found = reply_summary(_rows(spark, *[_reply(f'{{"formatted_address": {v}}}') for v in values])).orderBy("request_id")
    assert [r.formatted_address for r in found.collect()] == ["[North] road", "{x", None, None, None]


def test_area_names_are_strings(spark):
    areas = '[{"name": "[N]area"}, {"name": 5}, {"name": true}, {"name": "{x"}, {"name": []}, [], "{}", {"id": "1"}, {"name": "b"}]'
    found = business_areas(_rows(spark, _reply(f'{{"addressComponent": {{"businessAreas": {areas}}}}}'))).first()
    assert found.areas == ["[N]area", "{x", "b"]


def test_pois_are_objects(spark):
    pois = '["{\\"name\\": \\"no\\"}", {"name": "a", "businessarea": [], "type": null}, [], {"name": "[b]"}]'
    found = flatten_pois(_rows(spark, _reply(f'{{"pois": {pois}}}'))).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(0, 1, "a", "[]", None), (0, 3, "[b]", None, None)]


def test_the_last_of_repeated_keys_counts(spark):
    bodies = ['{"status": "0", "status": "1", "regeocode": {"pois": [], "pois": [{"name": "a", "name": "b"}]}}', '{"status": "1", "regeocode": {"a": 1}, "regeocode": []}']
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    assert [(r.request_id, r.name) for r in flatten_pois(_rows(spark, *bodies)).collect()] == [(0, "b")]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == before
