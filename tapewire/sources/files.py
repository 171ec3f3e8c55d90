"""Readers for the file-based inputs as they lie on storage.

The keyword list is a UTF-8 text file, one keyword per line; legacy
results are pipe-separated CSV files in dated folders.  Both are turned
into the same table shapes the jobs read from landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def keyword_lines_from_file(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a keyword file; lines end at LF and keep everything else as written.

    The bytes are decoded here rather than by the text reader, which would
    drop a leading byte-order mark that belongs to the first keyword.  A
    missing file gives an empty list, as an empty configuration would.
    """
    from tapewire.sinks.storage import _exists
    from tapewire.sources.tables import SCHEMAS

    if not _exists(spark, path):
        return spark.createDataFrame([], SCHEMAS["keyword_lines"])
    whole = spark.read.format("binaryFile").load(path).select(F.decode("content", "UTF-8").alias("text"))
    lines = whole.select(F.posexplode(F.split(F.col("text"), "\n")).alias("i", "line"))
    return lines.select((F.col("i") + 1).cast("int").alias("line_no"), "line")


def csv_files_below(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.csv`` file below ``root``, as the file system lists it; contents are read only where they are used."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true").load(root)


def legacy_files_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.csv`` file below ``root`` as (path, modified_ts, length, content)."""
    return csv_files_below(spark, root).select("path", F.col("modificationTime").alias("modified_ts"), "length", "content")
