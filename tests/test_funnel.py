from pyspark.sql import functions as F

from adlens.operators.buckets import bucket_dimensions
from adlens.operators.funnel import MEASURES, funnel, row_measures

# (copies, requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment)
ROWS = [
    (2, 1, 1, 0, 0, 0, 0, 0, 0, 0),
    (1, 1, 2, 1, 1, 1, 0, 5, 900, 900),
    (3, 1, 3, 1, 1, 1, 1, 7, 2000, 1000),
    (1, 1, 3, 1, 1, 1, 1, 0, 1500, 250),
    (1, 1, 4, 1, 0, 1, 1, 7, 900, 900),
    (1, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    (2, 2, 0, 1, 0, 0, 0, 0, 0, 0),
    (1, 3, 0, 1, 0, 0, 0, 0, 0, 0),
    (1, 3, 0, 0, 1, 1, 1, 7, 900, 900),
]
COLS = "sessionid string, requestmode int, processnode int, iseffective int, isbilling int, isbid int, iswin int, adorderid int, winprice double, adpayment double"


def _log(spark):
    data = []
    for i, (n, *vals) in enumerate(ROWS):
        data += [(f"s{i}", *vals[:7], float(vals[7]), float(vals[8]))] * n
    return spark.createDataFrame(data, COLS).withColumn("k", F.lit("all"))


def test_single_group_measures_never_swap(spark):
    r = funnel(_log(spark), ["k"]).first()
    assert [r[m] for m in MEASURES] == [8, 6, 4, 5, 3, 2, 1, 7.5, 3.25]


def test_row_measures_sum_to_report(spark):
    per_row = row_measures(_log(spark)).agg(*[F.sum(m).alias(m) for m in MEASURES]).first()
    assert [per_row[m] for m in MEASURES] == [8, 6, 4, 5, 3, 2, 1, 7.5, 3.25]


def test_null_numbers_count_as_zero_and_empty_groups_show_zeros(spark):
    df = spark.createDataFrame([("x", None, None, None, None, None, None, None, None, None)], COLS)
    r = funnel(df.withColumn("k", F.lit(1)), ["k"]).first()
    assert [r[m] for m in MEASURES] == [0] * 7 + [0.0, 0.0]


def test_buckets_are_exact(spark):
    df = spark.createDataFrame(
        [("a", " 移动", "WIFI", 1, 1), ("b", "移动", "Wifi", 2, 2), ("c", None, None, None, None), ("d", "电信", "4g ", 3, 3)],
        "sessionid string, ispname string, networkmannername string, devicetype int, client int",
    )
    got = {r.sessionid: tuple(r)[1:] for r in bucket_dimensions(df).collect()}
    assert got["a"] == ("其他", "其他", "手机", "Android")
    assert got["b"] == ("移动", "Wifi", "平板", "IOS")
    assert got["c"] == ("其他", "其他", "其他", "其他")
    assert got["d"] == ("电信", "其他", "其他", "其他")


def test_reports_reconcile(spark, data_root):
    from adlens.plans.reports import funnel_reconciliation

    rows = {r.report: r for r in funnel_reconciliation(spark, f"{data_root}/odd").collect()}
    assert set(rows) == {"location", "carrier", "network", "device", "os", "platform", "app"}
    assert all(rows[k].matches_location for k in rows if k != "app")


def test_location_report_sql_equals_dataframe(spark, data_root):
    from oracle_compare import diff, spark_rows

    from adlens.plans.reports import funnel_by_location, funnel_by_location_sql

    d = f"{data_root}/odd"
    assert diff(spark_rows(funnel_by_location(spark, d)), spark_rows(funnel_by_location_sql(spark, d))) == ""


def test_reconciliation_fails_when_a_report_disagrees(spark):
    import pytest

    from adlens.operators.reconcile import reconcile_reports

    schema = (
        "dimension string, key1 string, key2 string, org_num bigint, val_num bigint, ad_num bigint, "
        "bid_num bigint, bidwin_num bigint, show_num bigint, click_num bigint, ad_consume double, ad_cost double"
    )
    must_match = ["location", "carrier", "network", "device", "os", "platform"]
    ok = [(r, "P", None, 2, 1, 1, 1, 1, 1, 1, 1.5, 0.5) for r in must_match] + [("app", "x", None, 1, 1, 1, 1, 1, 1, 1, 1.0, 0.5)]
    rows = {r.report: r.matches_location for r in reconcile_reports(spark.createDataFrame(ok, schema)).collect()}
    assert rows == dict.fromkeys(must_match, True) | {"app": False}
    bad = ok + [("network", "4G", None, 3, 1, 1, 1, 1, 1, 1, 1.5, 0.5)]
    with pytest.raises(Exception, match="disagrees"):
        reconcile_reports(spark.createDataFrame(bad, schema)).collect()


def test_a_report_without_groups_keeps_its_row(spark):
    from adlens.operators.funnel import MEASURES
    from adlens.operators.reconcile import REPORTS, reconcile_reports

    long = spark.createDataFrame([(r, *[1.0] * 9) for r in REPORTS if r != "app"], ["dimension", *MEASURES])
    found = {r.report: (r.n_groups, r.matches_location) for r in reconcile_reports(long).collect()}
    assert found == {r: (1, True) for r in REPORTS if r != "app"} | {"app": (0, False)}
