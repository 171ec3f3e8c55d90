"""Declared schemas of the landed tables and their Parquet reader.

Schemas are always declared, never inferred: a stock code must stay text
with its leading zeros, and a payload body must stay the raw response.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ENVELOPE = [
    T.StructField("seq", T.LongType()),
    T.StructField("fetched_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("status", T.IntegerType()),
]


def _payload_schema(body_type: T.DataType) -> T.StructType:
    return T.StructType(_ENVELOPE + [T.StructField("body", body_type)])


SCHEMAS: dict[str, T.StructType] = {
    "news_payloads": _payload_schema(T.StringType()),
    "rank_payloads": _payload_schema(T.StringType()),
    "quote_payloads": _payload_schema(T.StringType()),
    "forum_pages": _payload_schema(T.BinaryType()),
    "model_responses": T.StructType(
        [
            T.StructField("request_id", T.StringType()),
            T.StructField("report_date", T.DateType()),
            T.StructField("answered_ts", T.TimestampType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("body", T.StringType()),
            T.StructField("error", T.StringType()),
        ]
    ),
    "legacy_files": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("modified_ts", T.TimestampType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
    "keyword_lines": T.StructType(
        [T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())]
    ),
    "report_runs": T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("report_date", T.DateType()),
            T.StructField("as_of_ts", T.TimestampType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, tasks: int | None = None) -> DataFrame:
    """Read one landed table from ``data_dir`` with its declared schema.

    ``tasks`` deals the rows out evenly over that many tasks, for a few large
    files whose payloads are slow to parse.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df if tasks is None else df.repartition(tasks)


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per arrival number.

    A collector sometimes lands the same response twice as an identical
    row with the same ``seq``; those copies are one payload.
    """
    return payloads.dropDuplicates(["seq"])
