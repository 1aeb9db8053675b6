import json
import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from adlens import cli
from adlens.plans import daily
from adlens.sources import sinks


def test_wrong_argument_count_is_an_error(spark):
    with pytest.raises(SystemExit):
        cli.run(["report", "location"], spark)
    with pytest.raises(SystemExit):
        cli.run(["profiles", "only-one-path"], spark)


def test_report_to_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "carrier")
    cli.run(["report", "carrier", f"{data_root}/odd", "--out", out], spark)
    rows = spark.read.parquet(out).collect()
    assert {r.ispname for r in rows} <= {"电信", "移动", "联通", "其他"}


def test_report_to_a_database_replaces_its_table(spark, data_root, monkeypatch):
    calls = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, mode=None, properties=None: calls.append((url, table, properties)))
    monkeypatch.setattr(DataFrameWriter, "mode", lambda self, mode: calls.append(mode) or self)
    monkeypatch.setenv("REPORT_DB", "made up for the test")
    cli.run(["report", "os", f"{data_root}/sf0.001", "--jdbc-url", "jdbc:x", "--jdbc-user", "u", "--jdbc-password-env", "REPORT_DB"], spark)
    assert calls == ["overwrite", ("jdbc:x", "ClientRpt", {"user": "u", "password": "made up for the test"})]


def test_daily_run_from_text_files(spark, data_root, scratch, capsys):
    tables = {"log": "adlog_lines", "app_dict": "app_dict_lines", "stopwords": "stopword_lines", "replies": "geo_reply_lines"}
    for name, table in tables.items():
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").select("value").coalesce(1).write.text(f"{scratch}/{name}")
    for day in ("1", "2"):
        cli.run(["daily", *[f"{scratch}/{name}" for name in tables], f"{scratch}/days", day], spark)
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 2 * len(daily.OUTPUTS) and lines[: len(lines) // 2] == lines[len(lines) // 2 :]


def test_ingest_round_trip(spark, data_root, scratch):
    src = os.path.join(scratch, "raw")
    spark.read.parquet(f"{data_root}/odd/adlog_lines.parquet").write.text(src)
    dst = os.path.join(scratch, "typed")
    cli.run(["ingest", src, dst], spark)
    typed = spark.read.parquet(dst)
    assert len(typed.columns) == 85
    lines = spark.read.text(src)
    from adlens.sources.logs import rejected_log_lines

    assert typed.count() + rejected_log_lines(lines).count() == lines.count()


def test_publish_partitions_hands_every_row_to_a_writer(spark, scratch):
    class FileWriter:
        """Writes each partition's rows to its own JSON file (a stand-in for a key-value store)."""

        def __init__(self, folder):
            self.path = os.path.join(folder, f"{uuid.uuid4().hex}.json")

        def write(self, rows):
            with open(self.path, "w") as f:
                json.dump([r.asDict() for r in rows], f)

        def close(self):
            pass

    df = spark.range(100).selectExpr("CAST(id AS STRING) AS appid", "'n' AS appname").repartition(4)
    folder = scratch
    sinks.publish_partitions(df, lambda: FileWriter(folder))
    seen = []
    for name in os.listdir(folder):
        if name.endswith(".json"):
            with open(os.path.join(folder, name)) as f:
                seen += [r["appid"] for r in json.load(f)]
    assert sorted(seen, key=int) == [str(i) for i in range(100)]


def test_cells_rerun_replaces_only_its_snapshot(spark, data_root, scratch):
    out = os.path.join(scratch, "cells")
    d = os.path.join(scratch, "profiles")
    cli.run(["profiles", f"{data_root}/sf0.001", d], spark)
    cli.run(["cells", d, out, "2026-05-07"], spark)
    cli.run(["cells", d, out, "2026-05-08"], spark)
    from adlens.plans.profiles import read_profile_cells

    first = read_profile_cells(spark, out).where("qualifier = '2026-05-07'").count()
    cli.run(["cells", d, out, "2026-05-07"], spark)
    cells = read_profile_cells(spark, out)
    counts = {r.qualifier: r["count"] for r in cells.groupBy("qualifier").count().collect()}
    assert counts == {"2026-05-07": first, "2026-05-08": first}
    assert cells.select("family").distinct().collect()[0].family == "tags"
