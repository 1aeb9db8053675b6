"""Every job with reference SQL returns the same rows as that SQL on the odd tables."""

import pytest
from oracle_compare import diff, duck_columns, duck_connect, duck_rows, spark_rows

from adlens.plans import geo, graph, identity, ingest, profiles, reports, tagging
from adlens.plans.sql import all_sql
from adlens.streaming import funnel as stream_funnel
from adlens.streaming import tags as stream_tags

MODULES = [reports, ingest, geo, graph, identity, profiles, tagging, stream_funnel, stream_tags]
SQL = all_sql()


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_equals_reference_sql(spark, data_root, name):
    d = f"{data_root}/odd"
    con = duck_connect(d)
    df = _job(name)(spark, d)
    assert df.columns == duck_columns(con, SQL[name])
    assert diff(spark_rows(df), duck_rows(con, SQL[name])) == ""


@pytest.mark.parametrize("name", ["poi_area_counts", "poi_type_counts"])
def test_counts_are_ordered_ascending(spark, data_root, name):
    n = [r.n for r in _job(name)(spark, f"{data_root}/odd").collect()]
    assert n == sorted(n)
