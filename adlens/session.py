"""Session-level helpers: table paths and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_passing: ContextVar[list[str] | None] = ContextVar("_passing", default=None)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet dataset) inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, read with its declared schema when it has one."""
    from adlens.schema import TABLE_SCHEMAS

    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one
    already set on the SparkContext). Only a local-mode session without that
    setting gets a fresh private folder, since there every task shares the
    driver's file system.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="adlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared work folder for one job's output."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/adlens/{label}-{uuid.uuid4().hex}"
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    return path


def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder of the shared work folder, and the folder's path there."""
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder)


@contextmanager
def passing_scratch() -> Iterator[None]:
    """Remove what is written to new scratch paths in this block when it ends.

    A result that outlives the block must be written to a path from before it.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in made:
            store, folder = file_store(path)
            if store.get_file_info(folder).type == fs.FileType.Directory:
                store.delete_dir(folder)
