"""Funnel and row-count reports over the typed ad log.

Every report reads only the columns it needs, computes the nine measures in
one partial aggregate per task and shuffles one row per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.apps import resolve_app_names as _resolve, with_resolved_app_name
from adlens.operators.chance import KNOWN, click_chances
from adlens.operators.buckets import (
    bucket_dimensions as _buckets,
    carrier_bucket,
    device_bucket,
    network_bucket,
    os_bucket,
)
from adlens.operators.funnel import (
    COUNT_MEASURES,
    MEASURE_INPUTS,
    MONEY_MEASURES,
    funnel,
    measure_aggs,
    row_measures as _row_measures,
)
from adlens.operators.reconcile import reconcile_reports
from adlens.plans.common import ad_log, app_dict
from adlens.sources.sinks import write_json_lines


def _log(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return ad_log(spark, data_dir).select(*extra, *MEASURE_INPUTS)


def funnel_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine funnel measures per (provincename, cityname); null keys form their own group."""
    return funnel(_log(spark, data_dir, "provincename", "cityname"), ["provincename", "cityname"])


# The location report as one Spark SQL statement over the view ``adlog``.
LOCATION_REPORT_SPARK_SQL = """
SELECT provincename, cityname,
  count_if(requestmode = 1 AND processnode >= 1) AS org_num,
  count_if(requestmode = 1 AND processnode >= 2) AS val_num,
  count_if(requestmode = 1 AND processnode = 3) AS ad_num,
  count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1) AS bid_num,
  count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS bidwin_num,
  count_if(requestmode = 2 AND iseffective = 1) AS show_num,
  count_if(requestmode = 3 AND iseffective = 1) AS click_num,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
           THEN coalesce(winprice, 0) ELSE 0 END) / 1000.0 AS ad_consume,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
           THEN coalesce(adpayment, 0) ELSE 0 END) / 1000.0 AS ad_cost
FROM adlog
GROUP BY provincename, cityname
"""


def funnel_by_location_sql(spark: SparkSession, data_dir: str, preview: int = 0) -> DataFrame:
    """The location report through a registered view and one SQL statement.

    With ``preview`` > 0 the first rows are shown on the console.
    """
    ad_log(spark, data_dir).createOrReplaceTempView("adlog")
    report = spark.sql(LOCATION_REPORT_SPARK_SQL).select(
        "provincename",
        "cityname",
        *[F.col(m).cast("long").alias(m) for m in COUNT_MEASURES],
        *[F.col(m).cast("double").alias(m) for m in MONEY_MEASURES],
    )
    if preview > 0:
        report.show(preview, truncate=False)
    return report


def funnel_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per carrier bucket (China Telecom, China Mobile, China Unicom, other)."""
    return funnel(_log(spark, data_dir, "ispname"), [carrier_bucket().alias("ispname")])


def funnel_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per network bucket (2G, 3G, 4G, Wifi, other)."""
    return funnel(
        _log(spark, data_dir, "networkmannername"), [network_bucket().alias("networkmannername")]
    )


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per device bucket (phone, tablet, other)."""
    return funnel(_log(spark, data_dir, "devicetype"), [device_bucket().alias("devicetype")])


def funnel_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per operating-system bucket (Android, IOS, other)."""
    return funnel(_log(spark, data_dir, "client"), [os_bucket().alias("client")])


def funnel_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per ad platform provider id (the channel)."""
    return funnel(_log(spark, data_dir, "adplatformproviderid"), ["adplatformproviderid"])


def funnel_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per ad slot type code (``adspacetype``, 0 where the log had none).

    The key set is small and a few slot types hold most rows; the partial
    aggregate sends one row per slot type and task, so a hot type never
    meets in one task as raw rows.
    """
    return funnel(_log(spark, data_dir, "adspacetype"), ["adspacetype"])


def funnel_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per resolved app name; rows whose name resolves to null are left out."""
    log = _log(spark, data_dir, "appid", "appname")
    named = with_resolved_app_name(log, app_dict(spark, data_dir), "_name").where(
        F.col("_name").isNotNull()
    )
    return funnel(named, [F.col("_name").alias("appname")])


def report_keys(log: DataFrame, app_dict: DataFrame, *keep: str) -> DataFrame:
    """Each row once per report it counts in: ``keep``, (dimension, key1, key2) and the measures' inputs."""
    log = log.select(
        *keep, "provincename", "cityname", "ispname", "networkmannername", "devicetype", "client",
        "adplatformproviderid", "appid", "appname", *MEASURE_INPUTS,
    )
    log = with_resolved_app_name(log, app_dict, "_app")
    null = F.lit(None).cast("string")

    def key(dim: str, k1, k2=null):
        return F.struct(F.lit(dim).alias("dimension"), k1.alias("key1"), k2.alias("key2"))

    keys = F.array(
        key("location", F.col("provincename"), F.col("cityname")),
        key("carrier", carrier_bucket()),
        key("network", network_bucket()),
        key("device", device_bucket()),
        key("os", os_bucket()),
        key("platform", F.col("adplatformproviderid").cast("string")),
        key("app", F.col("_app")),
    )
    expanded = log.select(*keep, F.inline(keys), *MEASURE_INPUTS)
    return expanded.where((F.col("dimension") != F.lit("app")) | F.col("key1").isNotNull())


def all_dimensions_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven reports from a single scan: each row is expanded into one
    (dimension, key1, key2) per report and aggregated once."""
    expanded = report_keys(ad_log(spark, data_dir), app_dict(spark, data_dir))
    return expanded.groupBy("dimension", "key1", "key2").agg(*measure_aggs())


def funnel_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven funnel reports as one long table (dimension, key1, key2, measures)."""
    return all_dimensions_long(spark, data_dir)


def funnel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals per report and whether they equal the location report's.

    Every report except ``app`` must match; evaluating the result fails the job
    when one does not.
    """
    return reconcile_reports(all_dimensions_long(spark, data_dir))


def city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (provincename, cityname), exact values, nulls as their own group."""
    log = ad_log(spark, data_dir).select("provincename", "cityname")
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct")).select(
        "ct", "provincename", "cityname"
    )


def city_counts_json(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the city counts as JSON lines and read the export back."""
    from adlens.session import scratch_path

    target = path or scratch_path(spark, "city_counts_json")
    write_json_lines(city_counts(spark, data_dir), target)
    return spark.read.schema("ct bigint, provincename string, cityname string").json(target)


def row_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measures of every ad log row."""
    return _row_measures(ad_log(spark, data_dir).select("sessionid", *MEASURE_INPUTS))


def bucket_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier, network, device and OS bucket of every ad log row."""
    return _buckets(
        ad_log(spark, data_dir).select("sessionid", "ispname", "networkmannername", "devicetype", "client")
    )


def resolve_app_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's app name with placeholders replaced from the dictionary."""
    return _resolve(ad_log(spark, data_dir), app_dict(spark, data_dir))


def click_chance(spark: SparkSession, data_dir: str, since: str = "2026-05-07 00:00:00") -> DataFrame:
    """The chance of a click for every impression and click from ``since`` on, learned from those before."""
    log = ad_log(spark, data_dir).select("sessionid", "requestdate", "requestmode", "iseffective", *KNOWN)
    return click_chances(log, since)
