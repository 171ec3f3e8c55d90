"""Records of pipe-separated CSV files held as whole-file rows.

Legacy collectors wrote pipe-separated files with a header, UTF-8 with a
byte-order mark, fields holding '|', quotes or line breaks wrapped in
double quotes with inner quotes doubled.  The files arrive as rows of a
``binaryFile``-style table (path, content).  ``split_records`` is the
per-file tokenizer; ``file_records`` runs it over the table and yields
one row per record with its 1-based number after the header.  Typing and
validation of the fields happen afterwards in Spark expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DELIM = re.compile(r"[|\n]")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)


def split_records(text: str, sep: str = "|") -> list[list[str]]:
    """Split file text into records of fields.

    A field that starts with a double quote runs to the matching quote
    ('""' stands for one quote) and may hold separators and line breaks;
    an unterminated quoted field runs to the end of the text.  Records end
    at LF (a CR right before it is dropped); empty lines are no records; a
    last record without a line end counts like any other.
    """
    delim = _DELIM if sep == "|" else re.compile("[" + re.escape(sep) + "\n]")
    records: list[list[str]] = []
    fields: list[str] = []
    buf: list[str] = []
    at_field_start = True
    quoted_seen = False
    i, n = 0, len(text)
    while i < n:
        if at_field_start and text[i] == '"':
            quoted_seen = True
            j = i + 1
            while True:
                k = text.find('"', j)
                if k < 0:
                    buf.append(text[j:])
                    i = n
                    break
                if k + 1 < n and text[k + 1] == '"':
                    buf.append(text[j : k + 1])
                    j = k + 2
                    continue
                buf.append(text[j:k])
                i = k + 1
                break
            at_field_start = False
            continue
        m = delim.search(text, i)
        end = m.start() if m else n
        piece = text[i:end]
        if m is not None and m.group() == "\n" and piece.endswith("\r"):
            piece = piece[:-1]
        buf.append(piece)
        if m is None:
            i = n
            break
        fields.append("".join(buf))
        buf = []
        at_field_start = True
        i = end + 1
        if m.group() == "\n":
            if not (len(fields) == 1 and fields[0] == "" and not quoted_seen):
                records.append(fields)
            fields = []
            quoted_seen = False
    if buf or fields or not at_field_start:
        fields.append("".join(buf))
        if not (len(fields) == 1 and fields[0] == "" and not quoted_seen):
            records.append(fields)
    return records


def _record_batches(batches, sep):
    import pandas as pd

    for pdf in batches:
        out_path, out_no, out_fields = [], [], []
        for path, content in zip(pdf["path"], pdf["content"]):
            if content is None:
                continue
            text = bytes(content).decode("utf-8", errors="replace")
            if text.startswith("﻿"):
                text = text[1:]
            recs = split_records(text, sep)
            for no, rec in enumerate(recs[1:], start=1):
                out_path.append(path)
                out_no.append(no)
                out_fields.append(rec)
        if out_path:
            yield pd.DataFrame({"path": out_path, "record_no": out_no, "fields": out_fields})


def file_records(files: DataFrame, sep: str = "|") -> DataFrame:
    """(path, record_no, fields) for every record after each file's header line."""
    return files.select("path", "content").mapInPandas(lambda it: _record_batches(it, sep), RECORD_SCHEMA)


def named_fields(records: DataFrame, names: list[str]) -> DataFrame:
    """Records with their fields as named text columns, and whether each is complete: has exactly these fields."""
    columns = [F.get("fields", F.lit(i)).alias(n) for i, n in enumerate(names)]
    return records.select("path", "record_no", "fields", *columns, (F.size("fields") == len(names)).alias("complete"))
