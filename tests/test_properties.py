"""Properties: quoting round trips for any text; results do not depend on partitioning or row order."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapewire.operators import news
from tapewire.operators.keywords import load_keywords
from tapewire.sources.pipe_csv import split_records
from tapewire.sources.tables import read_table
from tests.conftest import scale_dir

FIELD = st.text(alphabet=st.sampled_from(list('ab |"\r\n中 ')), max_size=8)


def _quote(field: str) -> str:
    """The export quoting rule, stated independently of the Spark expression."""
    if any(c in field for c in '|"\r\n'):
        return '"' + field.replace('"', '""') + '"'
    return field


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=4), min_size=1, max_size=6))
def test_quoted_records_split_back(records):
    records = [r for r in records if r != [""]]
    text = "h1|h2\n" + "".join("|".join(_quote(f) for f in r) + "\n" for r in records)
    assert split_records(text)[1:] == records


def test_summary_ignores_partitioning_and_order(spark):
    d = scale_dir("sf0.01")
    payloads = read_table(spark, d, "news_payloads")
    keywords = load_keywords(read_table(spark, d, "keyword_lines"))

    def summary(p):
        hits = news.news_hit_rows(news.news_dedup_daily(news.news_items(p)), keywords)
        return Counter(map(tuple, news.keyword_daily_summary(hits).collect()))

    base = summary(payloads)
    assert summary(payloads.repartition(7)) == base
    assert summary(payloads.orderBy(F.rand(seed=3)).repartition(3, "key")) == base
