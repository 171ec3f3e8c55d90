"""Watchlist coverage, and the stored name table over several runs, on made-up rows."""

import datetime

from tapewire.operators import forum as fo
from tapewire.operators import ranking as rk
from tapewire.plans.stored import store_merged_versions
from tests.fixtures import local

NAMES = "code string, name string, symbol string, seq long, name_ts timestamp"


def test_watchlist_coverage(spark):
    day = datetime.date(2024, 1, 2)
    watched = spark.createDataFrame([(day, "600001", 1, "甲", "sh600001"), (day, "600002", 2, "乙", "sh600002"), (day, "600003", 3, "丙", "sh600003")],
                                    "day date, code string, position int, name string, symbol string")
    fetched = local("2024-01-02 23:30:00")
    pages = spark.createDataFrame([(1, "sh600001", fetched), (2, "sh600001", fetched), (3, "sh600002", fetched)], "seq long, key string, fetched_ts timestamp")
    posts = spark.createDataFrame([(day, "600001", k) for k in range(4)], "day date, code string, rank int")
    got = {r.code: (r.pages, r.titles, r.covered) for r in fo.watchlist_coverage(watched, pages, posts).collect()}
    assert got == {"600001": (2, 4, True), "600002": (1, 0, False), "600003": (0, 0, False)}


def test_stored_names_change_only_for_later_lookups(spark, scratch_dir):
    def run(*rows):
        updates = spark.createDataFrame([(code, name, "s", seq, None) for code, name, seq in rows], NAMES)
        merged = store_merged_versions(spark, updates, "names_test", scratch_dir, rk.merge_names)
        return {r.code: (r.name, r.seq) for r in merged.collect()}

    assert run() == {} and run() == {}
    assert run(("1", "a", 5)) == {"1": ("a", 5)}
    assert run(("1", "old", 4), ("2", "b", 1)) == {"1": ("a", 5), "2": ("b", 1)}
    assert run(("1", "new", 6)) == {"1": ("new", 6), "2": ("b", 1)}
    assert run(("1", "new", 6)) == {"1": ("new", 6), "2": ("b", 1)}
