"""Funnel reports that take in log files as they are delivered, corrected and delivered again.

Each delivery adds up its own files only. The stored report then loses the sums of
their earlier deliveries and gains the new ones. Money is summed as decimals, so taking
away what was once added leaves nothing behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.funnel import COUNT_MEASURES, MONEY_MEASURES, money_won, measure_conditions
from adlens.plans.reports import report_keys
from adlens.sources.published import latest_version, publish, version_folder

_KEYS = ["dimension", "key1", "key2"]
_SUMS = ["n_rows", *COUNT_MEASURES, *MONEY_MEASURES]
_MONEY = "decimal(38,6)"
_TOTALS = ", ".join(
    [f"{k} string" for k in _KEYS] + [f"{m} {_MONEY if m in MONEY_MEASURES else 'long'}" for m in _SUMS]
)
_FILES = "file string, version long"


def _added(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.groupBy(*keys).agg(*[F.sum(m).cast(_MONEY if m in MONEY_MEASURES else "long").alias(m) for m in _SUMS])


def deliver(spark: SparkSession, root: str, files: list[str], log: DataFrame, app_dict: DataFrame) -> None:
    """Take in a delivery of the named log files and write the updated reports as the next version under ``root``.

    ``log`` holds the rows of all ``files``, with the name of its file in the
    column ``file``; a file without rows is empty now. An earlier delivery of a file is replaced
    completely. Other log files are not read. A delivery counts once it is published,
    which happens last, so one that broke off can be repeated.
    """
    last = latest_version(spark, root)
    version = 0 if last is None else last + 1
    folder = version_folder(root, version)

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def stored(name: str, schema: str) -> DataFrame:
        if last is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{version_folder(root, last)}/{name}")

    money = [F.sum(money_won(source).cast(_MONEY)).alias(m) for m, source in MONEY_MEASURES.items()]
    counts = [F.count_if(c).alias(m) for m, c in measure_conditions().items()]
    own = report_keys(log, app_dict, "file").groupBy("file", *_KEYS).agg(F.count(F.lit(1)).alias("n_rows"), *counts, *money)
    own = write(own, "sums")

    named = spark.createDataFrame([(f,) for f in files], "file string")
    known = stored("files", _FILES)
    replaced = known.join(named, "file", "left_semi")
    change = _added(own, *_KEYS)
    # Only the versions that these files came in are read again, and they hold sums.
    for old in [r.version for r in replaced.select("version").distinct().collect()]:
        earlier = spark.read.schema(own.schema).parquet(f"{version_folder(root, old)}/sums")
        earlier = earlier.join(replaced.where(F.col("version") == old), "file", "left_semi")
        change = change.unionByName(_added(earlier, *_KEYS).select(*_KEYS, *[(-F.col(m)).alias(m) for m in _SUMS]))
    write(_added(stored("totals", _TOTALS).unionByName(change), *_KEYS).where("n_rows > 0"), "totals")
    current = named.select("file", F.lit(version).cast("long").alias("version"))
    write(known.join(named, "file", "left_anti").unionByName(current), "files")
    publish(spark, root, version)


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """All funnel reports (dimension, key1, key2, nine measures) over the last delivery of every file."""
    totals = spark.read.schema(_TOTALS).parquet(f"{version_folder(root, latest_version(spark, root))}/totals")
    money = [(F.col(m).cast("double") / 1000.0).alias(m) for m in MONEY_MEASURES]
    return totals.select(*_KEYS, *COUNT_MEASURES, *money)
