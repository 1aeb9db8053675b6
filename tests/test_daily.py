"""The daily run, its text inputs, and reports that take in deliveries."""

import os

import pytest
from oracle_compare import diff, spark_rows
from pyspark.sql import functions as F

from adlens.plans import daily
from adlens.plans.common import ad_log, app_dict
from adlens.plans.increments import current_reports, deliver
from adlens.plans.profiles import user_profiles
from adlens.plans.reports import funnel_all_dimensions
from adlens.session import read_table
from adlens.sources.dictionaries import load_app_dict
from adlens.sources.lines import read_lines
from adlens.sources.published import latest_version, publish, version_folder


def test_lines_are_numbered_through_all_files(spark, scratch):
    texts = ["\n".join(f"{f} {i}" for i in range(n)) + end for f, n, end in (("a", 700, "\n"), ("b", 1, ""), ("c", 2300, ""))]
    os.mkdir(f"{scratch}/in")
    for name, text in zip("abc", texts):
        with open(f"{scratch}/in/{name}.txt", "w") as out:
            out.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = {r.line_no: r.value for r in read_lines(spark, f"{scratch}/in").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == dict(enumerate("\n".join(t.rstrip("\n") for t in texts).split("\n"), 1))


def test_the_last_dictionary_line_wins_over_several_files(spark, scratch):
    os.mkdir(f"{scratch}/in")
    for name, app in (("1.txt", "old"), ("2.txt", "new")):
        with open(f"{scratch}/in/{name}", "w") as out:
            out.write(f"1\t{app}\tc\tm\tid1\tu\td\n")
    assert [tuple(r) for r in load_app_dict(read_lines(spark, f"{scratch}/in")).collect()] == [("id1", "new")]


def test_only_a_published_version_counts(spark, scratch):
    assert latest_version(spark, scratch) is None
    for number in (0, 1, 1):
        publish(spark, scratch, number)
    spark.range(1).write.parquet(version_folder(scratch, 2))
    assert latest_version(spark, scratch) == 1


@pytest.fixture(scope="module")
def two_days(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("days"))
    return root, [{r.output: r.n_rows for r in daily.daily_run(spark, f"{data_root}/odd", root, day).collect()} for day in ("d1", "d2")]


def test_a_second_run_gives_the_same_account(spark, data_root, two_days):
    _, (first, second) = two_days
    assert first == second and set(first) == set(daily.OUTPUTS)
    assert first["log"] + first["rejected"] == read_table(spark, f"{data_root}/odd", "adlog_lines").count()


def test_outputs_equal_the_single_jobs_on_the_days_folder(spark, two_days):
    root, (account, _) = two_days
    folder = version_folder(root, 0)
    profiles = spark.read.parquet(f"{folder}/profiles.parquet")
    assert diff(spark_rows(profiles), spark_rows(user_profiles(spark, folder))) == ""
    assert account["cells"] == profiles.select("profile_id").distinct().count()


def test_a_failed_run_publishes_nothing(spark, data_root, scratch, monkeypatch):
    monkeypatch.setitem(daily.REPORTS, "app", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        daily.daily_run(spark, f"{data_root}/sf0.001", scratch)
    assert latest_version(spark, scratch) is None


def test_delivered_files_replace_earlier_ones(spark, data_root, scratch):
    d = f"{data_root}/odd"
    log = ad_log(spark, d).withColumn("file", F.concat(F.lit("f"), (F.crc32("sessionid") % 3).cast("string")))
    names = app_dict(spark, d)
    report = lambda: spark_rows(current_reports(spark, scratch))
    deliver(spark, scratch, ["f1"], log.where("file = 'f1'").limit(50), names)
    for files in (["f0", "f1"], ["f2"], ["f2"]):
        deliver(spark, scratch, files, log.where(F.col("file").isin(files)), names)
    assert diff(report(), spark_rows(funnel_all_dimensions(spark, d))) == ""
    deliver(spark, scratch, ["f0", "f1", "f2"], log.limit(0), names)
    assert report() == []
