import os

from tapewire.operators import keywords as kw
from tapewire.plans import legacy_jobs
from tapewire.sources.files import keyword_lines_from_file, legacy_files_from_folder


def test_keyword_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "keywords.txt")
    # Made-up keyword file with a byte-order mark, padding, a blank line, a repeat and a comment-like line.
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿降息\n黄金\n  原油  \n\n　芯片　\n黄金\n# 备注\n")
    assert kw.load_keywords(keyword_lines_from_file(spark, path)) == ["﻿降息", "黄金", "原油", "芯片", "黄金", "# 备注"]
    assert kw.load_keywords(keyword_lines_from_file(spark, os.path.join(scratch_dir, "missing.txt"))) == []


def test_legacy_folder(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "site", "bot2_data", "raw_data")
    os.makedirs(folder)
    # Made-up legacy ranking file with an extra-field line and a cut-off last line.
    with open(os.path.join(folder, "2024_02_20_bot2_rank.csv"), "w", encoding="utf-8") as f:
        f.write("﻿datetime|rank|code|name|heat\n2024-02-20 00:00:37|1|009895|宇华恒环保|15867707.2\n"
                "2024-02-20 00:00:37|2|000001|x|1|extra\n2024-02-20 00:00:37|3|600001|\"a|b\"|0\n2024-02-20 00:05")
    rows = legacy_jobs.rank_import(legacy_files_from_folder(spark, os.path.join(scratch_dir, "site"))).orderBy("record_no").collect()
    assert [(r.record_no, r.code, r.name, r.heat) for r in rows] == [(1, "009895", "宇华恒环保", 15867707.2), (3, "600001", "a|b", 0.0)]
