"""The archive of CSV files: publishing a tree, loading one, and both in a row."""

import os
from collections import Counter

from tapewire.plans import archive_jobs, export_jobs, legacy_jobs
from tapewire.sources.files import legacy_files_from_folder
from tapewire.sources.tables import SCHEMAS
from tests.conftest import scale_dir


def _tree(root):
    return {os.path.relpath(os.path.join(d, f), root): open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(root) for f in names if f.endswith(".csv")}


def test_published_tree_is_found_and_loaded_by_the_imports(spark, scratch_dir):
    data, target = scale_dir("sf0.001"), os.path.join(scratch_dir, "tree")
    listed = {r.path: (r.length, r.records) for r in archive_jobs.legacy_archive_export_job(spark, data, target).collect()}
    files = _tree(target)
    assert {p: n for p, (n, _) in listed.items()} == {p: len(b) for p, b in files.items()}

    exports = {
        "bot1_data/raw_data/": export_jobs.news_hits_csv_export,
        "bot1_data/daily_summary_data/": export_jobs.keyword_summary_csv_export,
        "bot2_data/raw_data/": export_jobs.rank_snapshots_csv_export,
        "bot3_data/": export_jobs.forum_posts_csv_export,
    }
    want = {}
    for folder, export in exports.items():
        for r in export(spark, data, os.path.join(scratch_dir, "single", folder)).orderBy("file_name", "line_no").collect():
            want.setdefault(folder + r.file_name, []).append(r.line)
    assert files == {p: ("\n".join(lines) + "\n").encode() for p, lines in want.items()}
    assert {p: n for p, (_, n) in listed.items()} == {p: len(lines) - 1 for p, lines in want.items()}

    again = {r.path: (r.length, r.records) for r in archive_jobs.legacy_archive_export_job(spark, data, target).collect()}
    assert again == listed and _tree(target) == files

    report = archive_jobs.load_archive(legacy_files_from_folder(spark, target), os.path.join(scratch_dir, "loaded")).collect()
    kinds = Counter(r.kind for r in report)
    assert kinds["unknown"] == sum("daily_summary_data" in p for p in files) and kinds["posts"] == sum(p.startswith("bot3_data") for p in files)
    assert sum(r.kept for r in report if r.kind == "news") == sum(n for p, (_, n) in listed.items() if p.startswith("bot1_data/raw_data"))


def test_import_accounts_for_every_record(spark, scratch_dir):
    # Made-up archive: two roots with a file of the same day, broken records, a file of another kind, one without content.
    rows = [
        ("/a/bot1_data/raw_data/2024_02_20_bot1_raw.csv", "﻿datetime|content|target\nt1|one|k\nt2|two\nt3|\"th|ree\"|k"),
        ("/b/bot1_data/raw_data/2024_02_20_bot1_raw.csv", "datetime|content|target\nt1|one|k\n"),
        ("/a/bot2_data/raw_data/2024_02_21_bot2_rank.csv", "h\n2024-02-21 00:00:37|1|000001|x|2.5\n2024-02-21 00:00:37|one|000001|x|2.5\n\n"),
        ("/a/bot3_data/2024_02_21/2024_02_21_*ST_x_000001.csv", "rank|title\n1|good\n2|\n3|a|b\n"),
        ("/a/bot3_data/2024_02_21/2024_02_22_x_000001.csv", "rank|title\n1|another day's folder\n"),
        ("/a/readme.csv", "x\ny\n"),
        ("/a/bot1_data/raw_data/2024_02_23_bot1_raw.csv", None),
    ]
    files = spark.createDataFrame([(p, None, 0, None if t is None else t.encode()) for p, t in rows], SCHEMAS["legacy_files"])
    home = os.path.join(scratch_dir, "loaded")
    want = {
        rows[0][0]: ("news", "2024-02-20", 3, 2, 1),
        rows[1][0]: ("news", "2024-02-20", 1, 1, 0),
        rows[2][0]: ("rank", "2024-02-21", 2, 1, 1),
        rows[3][0]: ("posts", "2024-02-21", 3, 1, 2),
        rows[4][0]: ("unknown", None, 0, 0, 0),
        rows[5][0]: ("unknown", None, 0, 0, 0),
        rows[6][0]: ("news", "2024-02-23", 0, 0, 0),
    }
    for _ in range(2):
        got = {r.path: (r.kind, r.day and str(r.day), r.records, r.kept, r.dropped) for r in archive_jobs.load_archive(files, home).collect()}
        assert got == want
        stored = {name: spark.read.parquet(os.path.join(home, name)) for name in ("hits", "snapshots", "posts", "dropped")}
        assert {name: t.count() for name, t in stored.items()} == {"hits": 3, "snapshots": 1, "posts": 1, "dropped": 4}
    assert {(r.path, r.record_no, tuple(r.fields)) for r in stored["dropped"].where("kind = 'posts'").collect()} == {(rows[3][0], 2, ("2", "")), (rows[3][0], 3, ("3", "a", "b"))}
    assert stored["posts"].first().name == "*ST_x"


def test_kept_records_are_those_of_the_imports(spark):
    for name in ("sf0.01", "odd"):
        kept = Counter()
        for r in archive_jobs.legacy_archive_import_job(spark, scale_dir(name)).collect():
            kept[r.kind] += r.kept
        data = scale_dir(name)
        assert kept["news"] == legacy_jobs.legacy_news_import(spark, data).count()
        assert kept["rank"] == legacy_jobs.legacy_rank_import(spark, data).count()
        assert kept["posts"] == legacy_jobs.legacy_posts_import(spark, data).count()
