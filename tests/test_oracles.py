"""Each query that has oracle SQL beside its plan equals that SQL run by DuckDB over the same tables."""

import glob
import os

import pytest

from tapewire.plans import forum_jobs, health_jobs, legacy_jobs, news_jobs, ranking_jobs, report_jobs, research_jobs
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import scale_dir

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tapewire", "plans", "sql")
MODULES = [news_jobs, ranking_jobs, forum_jobs, report_jobs, health_jobs, legacy_jobs, research_jobs]
SQL_FILES = sorted(glob.glob(os.path.join(SQL_DIR, "*.sql")))


def plan_for(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: os.path.basename(p)[:-4])
def test_query_equals_sql(spark, sql_file, scale):
    name = os.path.basename(sql_file)[:-4]
    d = scale_dir(scale)
    cols, got = spark_rows(plan_for(name)(spark, d))
    with open(sql_file, encoding="utf-8") as f:
        want = duck_rows(f.read(), d, cols)
    assert got == want, diff(got, want)
