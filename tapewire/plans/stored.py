"""Stored results of the batch jobs.

A job's result is written to its own table under the storage root
(``<root>/tapewire/tables/<job>/<source tag>``) and read back, which also
cuts the lineage for anything built on it.  Partitioned tables replace
exactly the partitions present in the new result, so a re-run over the
same input leaves the table unchanged and partitions without new rows
keep their stored rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.sinks.storage import overwrite_partitions, read_stored, source_tag, storage_root, table_path


def job_table(spark: SparkSession, job: str, data_dir: str) -> str:
    return table_path(storage_root(spark), "tapewire", "tables", job, source_tag(data_dir))


def store_partitioned(spark: SparkSession, df: DataFrame, job: str, data_dir: str, partition_cols) -> DataFrame:
    """Replace the result's partitions in the job's table; return this run's result, computed once."""
    result = staged(spark, df, job)
    overwrite_partitions(result, job_table(spark, job, data_dir), tuple(partition_cols))
    return result


def staged(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """The result written to a folder of its own run and read back."""
    path = table_path(storage_root(spark), "tapewire", "runs", job, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_whole(spark: SparkSession, df: DataFrame, job: str, data_dir: str) -> DataFrame:
    """Replace the job's table with the result; return it as stored."""
    path = job_table(spark, job, data_dir)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_merged_versions(spark: SparkSession, updates: DataFrame, job: str, data_dir: str, merge) -> DataFrame:
    """Merge updates into the latest stored version and store the result as the next version.

    Versions are folders ``version=N``; readers take the greatest.  A
    version is never rewritten in place, so a table is never read and
    overwritten by the same job.
    """
    path = job_table(spark, job, data_dir)
    stored = read_stored(spark, path)
    latest = None if stored is None else stored.agg(F.max("version")).first()[0]
    if latest is None:  # nothing stored, or only versions without rows
        current, version = None, 0
    else:
        version = latest + 1
        current = stored.where(F.col("version") == version - 1).drop("version")
    merged = updates if current is None else merge(current, updates)
    merged.write.mode("overwrite").parquet(table_path(path, f"version={version}"))
    return spark.read.schema(updates.schema).parquet(table_path(path, f"version={version}"))
