"""Asking a paid geocoder about cells, with a journal that keeps every answer.

Tasks write each answer to the journal, a folder of JSON lines that all executors
share, before they ask for the next one. Whatever breaks a run, the next one asks
only for what the journal has no answer to.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import scratch_path

# A geocoder gets a cell's row and returns its business areas, or None if it found no answer.
Geocoder = Callable[[dict], list[str] | None]

_ENTRY = "geohash string, areas array<string>"


class GeocoderStopped(RuntimeError):
    """The geocoder raised an error; the answers up to then are in the journal."""


def read_journal(spark: SparkSession, journal: str) -> DataFrame:
    """(geohash, areas, n_calls) per cell ever asked: its answer, null if every call failed, and its calls."""
    # Makes the folder if this is the first run.
    spark.createDataFrame([], _ENTRY).write.mode("append").json(journal)
    entries = spark.read.schema(_ENTRY).option("mode", "DROPMALFORMED").json(journal)
    return entries.groupBy("geohash").agg(F.first("areas", ignorenulls=True).alias("areas"), F.count(F.lit(1)).alias("n_calls"))


def ask_geocoder(cells: DataFrame, geocoder: Geocoder, journal: str, connections: int = 8) -> None:
    """Ask ``geocoder`` about every row of ``cells`` (geohash and what it needs to know) without an answer in ``journal``.

    Cells are asked in order of their geohash within each of ``connections`` tasks.
    A cell whose earlier calls failed is asked once more. If the geocoder raises an error, its task asks no
    further; the others finish, and then this raises ``GeocoderStopped``. A task that
    Spark repeats goes on where the journal ends. ``journal`` must be on a file system that shows
    what was written to a file that is still open.
    """
    from pyarrow import fs

    spark = cells.sparkSession
    if spark.conf.get("spark.speculation", "false") == "true":
        raise ValueError("speculative tasks would ask, and pay, twice: turn spark.speculation off")
    answered = read_journal(spark, journal).where(F.col("areas").isNotNull()).select("geohash")
    # Stored, because the journal that decides what is left to ask grows from now on.
    left = scratch_path(spark, "cells-to-ask")
    cells.join(answered, "geohash", "left_anti").write.parquet(left)
    run, folder = uuid.uuid4().hex, re.sub(r"^file:/+", "/", journal.rstrip("/"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, path = fs.FileSystem.from_uri(folder)
        name, done, error = f"{path}/{run}-{task.partitionId()}", set(), None
        for i in range(task.attemptNumber()):
            earlier = store.get_file_info(f"{name}-{i}.json")
            if earlier.type == fs.FileType.File:
                with store.open_input_stream(earlier.path) as lines:
                    done |= {json.loads(x)["geohash"] for x in lines.read().splitlines() if x.endswith(b"}")}
        with store.open_output_stream(f"{name}-{task.attemptNumber()}.json") as out:
            for batch in batches:
                for cell in batch.to_pylist():
                    if error is None and cell["geohash"] not in done:
                        try:
                            areas = geocoder(cell)
                        except Exception as e:
                            error = f"{type(e).__name__}: {e}"
                            continue
                        out.write((json.dumps({"geohash": cell["geohash"], "areas": areas}) + "\n").encode())
                        out.flush()
        yield pa.RecordBatch.from_arrays([pa.array([error], pa.string())], ["error"])

    ordered = spark.read.parquet(left).repartitionByRange(connections, "geohash").sortWithinPartitions("geohash")
    stopped = ordered.mapInArrow(ask, "error string").agg(F.max("error")).first()[0]
    if stopped is not None:
        raise GeocoderStopped(stopped)


def completed_cache(area_cache: DataFrame, answers: DataFrame) -> DataFrame:
    """``area_cache`` with the non-null ``areas`` of ``answers`` put in where it has none."""
    new = answers.where(F.col("areas").isNotNull()).select(F.col("geohash").alias("_new_cell"), F.col("areas").alias("_new_areas"))
    merged = area_cache.select("geohash", "areas").join(new, F.col("geohash") == F.col("_new_cell"), "full")
    return merged.select(
        F.coalesce("geohash", "_new_cell").alias("geohash"), F.coalesce("areas", "_new_areas").alias("areas")
    )
