"""Reading the input tables of a data folder and the derived side inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.session import read_table, scratch_path
from adlens.sources.dictionaries import load_app_dict, load_stopwords


def ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ad log of ``data_dir``."""
    return read_table(spark, data_dir, "adlog")


def app_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app dictionary of ``data_dir``: one name per app id."""
    return load_app_dict(read_table(spark, data_dir, "app_dict_lines"))


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop words of ``data_dir``."""
    return load_stopwords(read_table(spark, data_dir, "stopword_lines"))


def area_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area cache of ``data_dir`` as stored (geohash, areas)."""
    return read_table(spark, data_dir, "area_cache")


def geo_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reverse-geocoder replies of ``data_dir``."""
    return read_table(spark, data_dir, "geo_responses")


def write_version(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new Parquet version under the shared work folder and read it back.

    The version path is new, so a table that is being read is never overwritten.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
