"""Reading the corpus tables, and cutting lineage through the shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewire.sinks.storage import delete_folder

_folders: ContextVar[list[str] | None] = ContextVar("folders", default=None)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, named by spark.checkpoint.dir.

    A session on one machine that sets none gets a temporary folder; on a cluster
    that is an error, as executors could not read each other's files.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="tapewire-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a folder below the shared one that no other run uses."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def passing_folders(spark: SparkSession) -> Iterator[list[str]]:
    """Gives the list of folders that stored() writes inside, and deletes those still in it at the end.

    Take out of the list what is read later on. After an error all folders stay.
    """
    outer = _folders.set([])
    try:
        yield _folders.get()
        for path in _folders.get():
            delete_folder(spark, path)
    finally:
        _folders.reset(outer)


def stored(df: DataFrame, purpose: str = "step") -> DataFrame:
    """df written to the shared folder and read back, so that no later step computes it again."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    if _folders.get() is not None:
        _folders.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and(df: DataFrame, columns: str, id_column: str = "doc_id") -> StructType:
    """The schema of df's id column followed by the given columns."""
    return StructType([df.schema[id_column], *StructType.fromDDL(columns)])
