"""A paid geocoder is never asked twice for an answer. Geocoders and their answers are made up for the tests."""

import json
import os

import pytest

from adlens.operators.geocoding import GeocoderStopped, ask_geocoder, completed_cache, read_journal
from adlens.operators.numbering import number_sorted


@pytest.fixture()
def cells(spark):
    return spark.createDataFrame([(f"c{i:02}", float(i)) for i in range(20)], "geohash string, lon double")


def calls(spark, journal):
    return {r.geohash: (r.areas, r.n_calls) for r in read_journal(spark, journal).collect()}


def test_a_broken_run_keeps_its_answers(spark, cells, scratch):
    journal = os.path.join(scratch, "journal")

    def breaking(cell):
        if cell["lon"] >= 10:
            raise ConnectionError("down")
        return [] if cell["lon"] == 1 else None if cell["lon"] == 2 else ["é"]

    with pytest.raises(GeocoderStopped, match="ConnectionError: down"):
        ask_geocoder(cells, breaking, journal, connections=3)
    expected = {f"c{i:02}": (["é"], 1) for i in range(10)} | {"c01": ([], 1), "c02": (None, 1)}
    assert calls(spark, journal) == expected
    for n_calls in (2, 3):
        ask_geocoder(cells, lambda cell: None if cell["lon"] == 2 else ["new"], journal, connections=2)
        expected = {f"c{i:02}": (["new"], 1) for i in range(10, 20)} | expected | {"c02": (None, n_calls)}
        assert calls(spark, journal) == expected


def test_a_line_cut_in_writing_is_no_answer(spark, cells, scratch):
    journal = os.path.join(scratch, "journal")
    os.mkdir(journal)
    with open(f"{journal}/old.json", "w") as out:
        out.write(json.dumps({"geohash": "c00", "areas": ["x"]}) + '\n{"geohash":"c01","are')
    assert calls(spark, journal) == {"c00": (["x"], 1)}
    ask_geocoder(cells, lambda cell: [], journal)
    assert calls(spark, journal)["c00"] == (["x"], 1) and len(calls(spark, journal)) == 20


def test_answers_complete_the_cache(spark):
    kind = "geohash string, areas array<string>"
    cache = spark.createDataFrame([("a", ["kept"]), ("b", None), ("c", None)], kind)
    answers = spark.createDataFrame([("a", ["x"]), ("b", []), ("c", None), ("d", ["new"]), ("e", None)], kind)
    assert {r.geohash: r.areas for r in completed_cache(cache, answers).collect()} == {"a": ["kept"], "b": [], "c": None, "d": ["new"]}


def test_numbers_follow_the_order(spark):
    found = number_sorted(spark.range(0, 5000, 1, 7).selectExpr("id * 7919 % 5000 AS x"), "x").collect()
    assert sorted((r.position, r.x) for r in found) == [(i + 1, i) for i in range(5000)]
