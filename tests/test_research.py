"""Research jobs whose results SQL does not state: title scores and the factor panel."""

import datetime
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapewire.operators import outcomes, stock_links
from tapewire.operators.factors import sentiment_factors
from tapewire.operators.title_sentiment import scored_titles
from tapewire.plans import research_jobs
from tests.conftest import scale_dir
from tests.fixtures import local

DAY = datetime.date(2024, 3, 4)


def loss(pairs, score_of):
    term = lambda share, chance: -share * math.log(chance) if share else 0.0
    return sum(term(label, score_of(s)) + term(1 - label, 1 - score_of(s)) for label, s in pairs) / len(pairs)


def test_title_scores_fit_the_labels(spark):
    rows = research_jobs.forum_title_sentiment(spark, scale_dir("sf0.1")).collect()
    pairs = [(r.label, r.score) for r in rows if r.label is not None]
    mean = sum(label for label, _ in pairs) / len(pairs)
    assert loss(pairs, lambda s: s) < loss(pairs, lambda _: mean)
    scores = {}
    for r in rows:
        scores.setdefault(r.title, set()).add(r.score)
    assert all(len(s) == 1 for s in scores.values()) and all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("labels", [[1.0, 1.0, 1.0], [0.0, 0.0, 0.0], [0.25, 0.25, 0.25]])
def test_titles_with_one_mean_label_all_score_it(spark, labels):
    titles = spark.createDataFrame([*zip(["涨了", "跌了", "涨了"], labels), ("横盘", None)], "title string, label double")
    assert all(abs(r.score - labels[0]) < 0.001 for r in scored_titles(titles).collect())
    assert [r.score for r in scored_titles(titles.where("label is null")).collect()] == [None]


def test_factors_of_stocks_that_only_some_sources_mention(spark):
    frame = lambda rows, schema: spark.createDataFrame([(DAY, *r) for r in rows], "day date, " + schema)
    panel = sentiment_factors(
        links=frame([("600001",), ("600001",), ("x",)], "code string"),
        snapshots=frame([("600001", 1, 5, 2.0), ("600001", 1, None, 4.0), ("600001", 2, 3, 0.0), ("000002", 2, None, 1.0)], "code string, seq long, rank int, heat double"),
        posts=frame([("000002",), (None,)], "code string"),
        verdicts=frame([("300003", "bullish"), ("300003", "neutral"), ("300003", "bearish"), ("300003", "bullish")], "code string, sentiment string").withColumnRenamed("day", "report_date"),
    )
    assert Counter(tuple(r)[1:] for r in panel.collect()) == Counter(
        [("600001", 2, 2, 3, 2.0, 0, 0, None), ("000002", 0, 1, None, 1.0, 1, 0, None), ("300003", 0, 0, None, None, 0, 4, 0.25)]
    )


def test_links_by_name_code_and_both(spark):
    stories = spark.createDataFrame(
        [(DAY, "a", 1, 0, None, "甲乙丙（600001）"), (DAY, None, 1, 1, None, "x" * 70 + "甲乙" * 2), (DAY, "c", 2, 0, None, "1600001和000002"), (DAY, "d", 2, 1, None, "\n😀甲\n")],
        "day date, news_id string, seq long, pos int, poll_ts timestamp, digest string",
    )
    names = spark.createDataFrame([("600001", " 甲乙丙"), ("600009", "甲乙"), ("000002", " "), ("hk1", "😀甲"), ("600010", "甲乙")], "code string, name string")
    found = {(r.seq, r.pos, r.code): (r.name, r.matched_by) for r in stock_links.stock_news_links(stories, names).collect()}
    assert found == {
        (1, 0, "600001"): ("甲乙丙", "both"), (1, 0, "600009"): ("甲乙", "name"), (1, 0, "600010"): ("甲乙", "name"),
        (1, 1, "600009"): ("甲乙", "name"), (1, 1, "600010"): ("甲乙", "name"), (2, 0, "000002"): ("", "code"), (2, 1, "hk1"): ("😀甲", "name"),
    }


def test_texts_give_out_their_names_and_hardly_anything_else(spark):
    # Made-up names and texts, longer than the block of characters that is searched at once.
    names = ["甲乙丙", "乙丙", "*ST丁戊", "😀己", "庚"]
    edge = stock_links.BLOCK_CHARS
    texts = ["子" * (edge - 1) + "甲乙丙" + "丑寅" * edge, "甲乙", "丙*ST丁", "戊*ST丁戊😀己", None, "", "辛庚" + "卯辰巳" * 1000]
    found = stock_links.possible_names(F.col("text"), spark.createDataFrame([(f" {n}",) for n in [*names, " "]] + [(None,)], "name string"))
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").coalesce(1).select("k", found.alias("runs")).collect()
    assert {r.k: sorted(r.runs) for r in rows} == {k: sorted(n for n in names if n in (text or "")) for k, text in enumerate(texts)}


def test_prices_a_day_before_and_after(spark):
    asked = local("2024-03-04 06:00:00")
    day = datetime.timedelta(days=1)
    second = datetime.timedelta(seconds=1)
    prices = [("exact", asked - day, 1, 5.0), ("exact", asked + day, 2, 6.0), ("old", asked - day - second, 3, 5.0), ("old", asked + day + second, 4, 6.0)]
    prices += [("tie", asked, 6, 2.0), ("tie", asked, 5, 1.0), ("tie", asked + second, 7, 1.0)]
    verdicts = spark.createDataFrame([("r", k, DAY, c, "bullish") for k, c in enumerate(["exact", "old", "tie", None])], "request_id string, pos int, report_date date, code string, sentiment string")
    answered = spark.createDataFrame([("r", asked)], "request_id string, answered_ts timestamp")
    found = outcomes.verdict_outcomes(verdicts, answered, spark.createDataFrame(prices, "code string, at timestamp, seq long, price double")).collect()
    assert {r.code: (r.price_before, r.price_after, r.correct) for r in found} == {"exact": (5.0, 6.0, True), "old": (None, None, None), "tie": (2.0, 1.0, False), None: (None, None, None)}


def test_stories_belong_to_every_theme_they_hold(spark):
    # Made-up stories.
    stories = spark.createDataFrame([(DAY, 1, 0, "原油和黄金"), (DAY, 1, 1, None), (DAY, 2, 0, "AI芯片 a.b"), (DAY, 2, 1, "axb")], "day date, seq long, pos int, digest string")
    found = stock_links.story_themes(stories, ["黄金", "原油", "黄金", "ai芯片", "a.b"]).collect()
    assert Counter((r.seq, r.pos, r.keyword) for r in found) == Counter([(1, 0, "黄金"), (1, 0, "原油"), (2, 0, "a.b")])
    assert stock_links.story_themes(stories, []).count() == 0
