"""Turn a raw document collection into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the one before it
kept; its result is written as Parquet and read again, and its intermediate tables
are removed. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.names import free_name
from adlens.llm.decontamination import without_contaminated
from adlens.llm.language import UNKNOWN, identify, learn_profiles
from adlens.llm.near_duplicates import without_near_duplicates
from adlens.llm.packing import pack
from adlens.llm.repeated_passages import remove_repeats
from adlens.session import passing_scratch, read_table, scratch_path


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a letter.

    A text in a language that the collection's labels do not teach counts as the
    nearest one that they do, and stays.
    """
    names = docs.columns
    # Columns of the documents that have the names of the result step aside.
    aside = {c: free_name(f"_{c}", names) for c in names if c.lower() in ("lang_pred", "score")}
    found = identify(docs.withColumnsRenamed(aside), learn_profiles(docs), keep_text=True).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in names])


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; a character cut in two goes whole."""
    rows = remove_repeats(docs, whole_characters=True).select("row.*", F.col("text").cast("string").alias("text"))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table of ``data_dir``."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return pack(docs)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with passing_scratch():
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
