import contextlib
import io
import os

import pytest

from adlens.plans import reports
from adlens.sources import sinks


def test_json_export_round_trip(spark, data_root, scratch):
    target = os.path.join(scratch, "cities")
    back = reports.city_counts_json(spark, f"{data_root}/odd", target)
    from oracle_compare import diff, spark_rows

    assert diff(spark_rows(back), spark_rows(reports.city_counts(spark, f"{data_root}/odd"))) == ""
    with pytest.raises(Exception):
        sinks.write_json_lines(reports.city_counts(spark, f"{data_root}/odd"), target)


def test_cells_replace_only_their_snapshot(spark, scratch):
    path = os.path.join(scratch, "cells")
    schema = "row_key string, family string, qualifier string, value string"
    sinks.write_partitions(spark.createDataFrame([("a", "tags", "d1", "x,1"), ("a", "tags", "d2", "y,1")], schema), path, "qualifier")
    sinks.write_partitions(spark.createDataFrame([("b", "tags", "d2", "z,2")], schema), path, "qualifier")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("row_key", "qualifier", "value").collect())
    assert got == [("a", "d1", "x,1"), ("b", "d2", "z,2")]


def test_versions_are_never_overwritten(spark, scratch):
    df = spark.createDataFrame([("a", "x")], "appid string, appname string")
    sinks.write_version(df, scratch, "1")
    with pytest.raises(Exception):
        sinks.write_version(df, scratch, "1")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_reports_prune_columns_and_aggregate_map_side(spark, data_root):
    plan = _plan(reports.funnel_by_carrier(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan or "partial_sum" in plan
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "ispname" in read and "sessionid" not in read and "title" not in read


def test_core_operators_stay_in_the_jvm(spark, data_root):
    from adlens.plans import profiles, tagging

    d = f"{data_root}/sf0.001"
    for df in [tagging.tag_rows(spark, d), reports.funnel_all_dimensions(spark, d), profiles.merge_tags(spark, d)]:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_expensive_expressions_stay_out_of_filters(spark, data_root):
    from adlens.plans import geo, identity, ingest

    d = f"{data_root}/sf0.001"
    for df in [ingest.ingest_log(spark, d), geo.filter_bbox(spark, d), identity.identity_edges(spark, d)]:
        filters = [line for line in _plan(df).splitlines() if line.strip(" +-:*").startswith("Filter")]
        assert not any(k in f for f in filters for k in ("split(", "regexp_extract", "RLIKE"))


def test_profiles_sum_tags_and_identifiers_once(spark, data_root):
    from adlens.plans import profiles

    sums = [line for line in _plan(profiles.user_profiles(spark, f"{data_root}/sf0.001")).splitlines() if "keys=[profile_id" in line]
    assert len(sums) == 2  # before and after one shuffle
