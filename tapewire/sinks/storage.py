"""Stored tables under a shared folder.

Jobs that keep results (hits, snapshots, summaries, posts, answers,
exported files, streaming state) write under a root folder that every
executor can reach.  By default it is the session's
``spark.checkpoint.dir``, the shared folder a cluster names for
checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


STORAGE_ROOT_CONF = "spark.tapewire.storageRoot"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored results.

    ``spark.tapewire.storageRoot`` when the session sets it; else the session's
    ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    session on one machine that sets none gets a temporary folder; on a
    cluster that is an error, as executors could not read each other's files.
    """
    root = spark.conf.get(STORAGE_ROOT_CONF, None)
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir or {STORAGE_ROOT_CONF} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="tapewire-")
        spark.conf.set(STORAGE_ROOT_CONF, root)
    return root


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(p))
    except Exception:
        # Remote sessions have no file-system handle: probe by listing the folder instead.
        try:
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).limit(1).count()
            return True
        except Exception:
            return False


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A stored Parquet table, or None when nothing has been stored there yet."""
    if not _exists(spark, path):
        return None
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def append_partitioned(df: DataFrame, path: str, partition_cols=("day",)) -> None:
    """Append rows to a Parquet table partitioned by ``partition_cols``; an empty frame writes no data files."""
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols=("day",)) -> None:
    """Replace exactly the partitions present in ``df``; other partitions keep their stored rows."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_line_files(lines: DataFrame, path: str) -> None:
    """Write (file_name, line_no, line) rows as text files ``path/<file_name>``, lines in order.

    Each file's lines go to one task, sorted by line_no.  Finished files move to
    their names, where they replace earlier versions; other files stay.
    """
    spark = lines.sparkSession
    parts = table_path(path, f"_parts-{uuid.uuid4().hex}")
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .partitionBy("file_name")
        .text(parts)
    )
    jvm, settings = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    folder = hadoop.Path(parts)
    store = folder.getFileSystem(settings)
    files = hadoop.FileContext.getFileContext(store.getUri(), settings)
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    for part in store.globStatus(hadoop.Path(parts, "file_name=*/part-*")) or []:
        source = part.getPath()
        target = hadoop.Path(path, unquote(source.getParent().getName().removeprefix("file_name=")))
        store.mkdirs(target.getParent())
        files.rename(store.makeQualified(source), store.makeQualified(target), replace)
    store.delete(folder, True)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote during this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def qualified(spark: SparkSession, path: str) -> str:
    """The path as file listings give it, with its scheme and without a final slash."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def source_tag(source: str) -> str:
    """Short stable tag of a source folder, to keep outputs of different landings apart."""
    import hashlib

    whole = source.rstrip("/") if "://" in source else os.path.abspath(source)
    return hashlib.sha1(whole.encode("utf-8")).hexdigest()[:12]


def table_path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)
