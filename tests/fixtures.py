"""Builders of small landed tables for tests."""

from __future__ import annotations

import datetime
import json

from tapewire.sources.tables import SCHEMAS

UTC = datetime.timezone.utc


def local(text: str) -> datetime.datetime:
    """Instant of a local (UTC+8) 'yyyy-MM-dd HH:mm:ss' text."""
    naive = datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    return (naive - datetime.timedelta(hours=8)).replace(tzinfo=UTC)


def payloads(spark, rows, table="news_payloads"):
    """rows: (seq, fetched_ts, key, status, body)."""
    return spark.createDataFrame(rows, SCHEMAS[table])


def news_body(items) -> str:
    return "var ajaxResult=" + json.dumps({"rc": 1, "LivesList": items}, ensure_ascii=False) + ";"


def keyword_lines(spark, lines):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], SCHEMAS["keyword_lines"])
