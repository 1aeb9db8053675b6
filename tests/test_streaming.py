import os

from oracle_compare import diff, spark_rows

from adlens.operators.funnel import funnel
from adlens.streaming.funnel import KEYS, latest_report, start_location_report


def test_stream_report_restarts_without_double_counting(spark, data_root, scratch):
    log = spark.read.parquet(f"{data_root}/odd/adlog.parquet")
    incoming = os.path.join(scratch, "incoming")
    parts = log.randomSplit([0.5, 0.5], seed=3)
    parts[0].repartition(3).write.parquet(incoming)
    report, ckpt = os.path.join(scratch, "report"), os.path.join(scratch, "ckpt")
    start_location_report(spark, incoming, report, ckpt, files_per_batch=1).awaitTermination()
    parts[1].repartition(2).write.mode("append").parquet(incoming)
    start_location_report(spark, incoming, report, ckpt, files_per_batch=1).awaitTermination()
    expected = funnel(spark.read.parquet(incoming), KEYS)
    assert diff(spark_rows(latest_report(spark, report)), spark_rows(expected)) == ""


def test_stream_tags_restart_exactly_once(spark, data_root, scratch):
    from adlens.operators import tags as T
    from adlens.plans.common import app_dict, area_cache, stopwords
    from adlens.plans.tagging import TAG_INPUTS
    from adlens.streaming.tags import start_tagging

    d = f"{data_root}/odd"
    log = spark.read.parquet(f"{d}/adlog.parquet")
    incoming = os.path.join(scratch, "incoming")
    parts = log.randomSplit([0.6, 0.4], seed=5)
    parts[0].repartition(2).write.parquet(incoming)
    taggers = T.standard_taggers(app_dict(spark, d), area_cache(spark, d))
    out, ckpt = os.path.join(scratch, "tags"), os.path.join(scratch, "ckpt")
    start_tagging(spark, incoming, taggers, stopwords(spark, d), out, ckpt).awaitTermination()
    parts[1].repartition(2).write.mode("append").parquet(incoming)
    start_tagging(spark, incoming, taggers, stopwords(spark, d), out, ckpt).awaitTermination()
    batch = T.apply_taggers(
        spark.read.parquet(incoming).select("sessionid", *TAG_INPUTS), taggers, stopwords=stopwords(spark, d)
    )
    assert diff(spark_rows(spark.read.parquet(out)), spark_rows(batch)) == ""
