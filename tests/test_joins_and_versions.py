"""Hot join keys are split over tasks, and published versions build on each other."""

import os

import pytest
from pyspark.sql import functions as F

from adlens import cli
from adlens.operators.joins import split_join

_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture()
def skewed(spark):
    before = {k: spark.conf.get(k, None) for k in _SKEW}
    for k, v in _SKEW.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_key_is_split_against_an_aggregate(skewed):
    rows = skewed.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 20 > 0, 7).otherwise(F.col("id")).alias("key"), "id")
    sums = rows.groupBy(F.col("key").alias("of")).agg(F.count("*").alias("n"))
    joined = split_join(rows, sums, "key", "of")
    assert len(joined.collect()) == 200_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_null_keys_match_nothing(spark):
    left = spark.createDataFrame([(None, 1), (2, 2)], "a int, x int")
    right = spark.createDataFrame([(None, 1), (2, 2)], "b int, y int")
    assert sorted(r.x for r in split_join(left, right, "a", "b").collect()) == [2]
    assert sorted(r.x for r in split_join(left, right, "a", "b", "left_anti").collect()) == [1]
    assert sorted(r.x for r in split_join(left, right, "a", "b", "left").collect()) == [1, 2]


def test_lookup_versions_keep_earlier_names(spark, scratch):
    lines = lambda *ids: [(i + 1, f"{i}\tname {a}\tc\tm\t{a}\tu\td") for i, a in enumerate(("appid", *ids))]
    root = os.path.join(scratch, "lookup")
    for version, ids in (("1", ("a", "b")), ("2", ("a",))):
        folder = os.path.join(scratch, f"in{version}")
        spark.createDataFrame(lines(*ids), "line_no long, value string").write.parquet(f"{folder}/app_dict_lines.parquet")
        spark.createDataFrame([], "appid string, appname string").write.parquet(f"{folder}/app_lookup.parquet")
        cli.run(["publish-lookup", folder, root, version, *(["--previous", "1"] if version == "2" else [])], spark)
    assert {"a", "b"} <= {r.appid for r in spark.read.parquet(f"{root}/version=2").collect()}
