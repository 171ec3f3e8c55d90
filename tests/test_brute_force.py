"""Queries without SQL compared with simple independent versions over the raw tables."""

import csv
import html
import io
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tapewire.operators import forum as fo
from tapewire.sources.pipe_csv import file_records
from tapewire.sources.tables import read_table
from tests.conftest import scale_dir

SCALES = ["sf0.001", "sf0.01", "sf0.1", "odd"]

_RULE_A = re.compile(r'<div class="([^"]*)">\s*<a[^>]*>(.*?)(?:</a>|$)', re.S)
_RULE_B = re.compile(r'<td>\s*<a href="([^"]*)"[^>]*>(.*?)(?:</a>|$)', re.S)


def _leading_text(inner):
    text = inner.split("<", 1)[0]
    return html.unescape(text) if text else None


def _brute_links(page):
    a = [_leading_text(inner) for cls, inner in _RULE_A.findall(page) if "tit_01" in cls]
    if a:
        return a
    return [_leading_text(inner) for href, inner in _RULE_B.findall(page) if "tid" in html.unescape(href)]


@pytest.mark.parametrize("scale", SCALES)
def test_forum_links_equal_regex_extraction(spark, scale):
    d = scale_dir(scale)
    rows = pq.read_table(f"{d}/forum_pages.parquet").to_pylist()
    want, cut = Counter(), {}
    for r in {r["seq"]: r for r in rows}.values():
        if r["status"] != 200 or not r["body"]:
            continue
        page = r["body"].decode("gbk", errors="replace")
        links = _brute_links(page)
        truncated = not page.rstrip().endswith("</html>")
        if truncated and links:
            cut[r["seq"]] = len(links) - 1
        for i, t in enumerate(links):
            want[(r["seq"], i, t)] += 1
    got = Counter(
        (x.seq, x.pos, x.text) for x in fo.forum_link_extract(read_table(spark, d, "forum_pages").dropDuplicates(["seq"])).collect()
    )

    # On a cut-off page the link cut by the end is not checked.
    def keep(k):
        return not (k[0] in cut and k[1] >= cut[k[0]])

    assert Counter({k: v for k, v in got.items() if keep(k)}) == Counter({k: v for k, v in want.items() if keep(k)})
    assert sum(want.values()) > 0


@pytest.mark.parametrize("scale", SCALES)
def test_legacy_records_equal_csv_module(spark, scale):
    d = scale_dir(scale)
    want = Counter()
    for r in pq.read_table(f"{d}/legacy_files.parquet").to_pylist():
        text = r["content"].decode("utf-8", errors="replace")
        if text.startswith("﻿"):
            text = text[1:]
        records = [rec for rec in csv.reader(io.StringIO(text, newline=""), delimiter="|", quotechar='"', strict=False) if rec]
        for no, rec in enumerate(records[1:], start=1):
            want[(r["path"], no, tuple(rec))] += 1
    got = Counter((x.path, x.record_no, tuple(x.fields)) for x in file_records(read_table(spark, d, "legacy_files")).collect())
    assert got == want and sum(want.values()) > 0
