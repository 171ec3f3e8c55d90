"""Spells on the popularity list, sources of focus items, the test of factors and rising terms, each against a plain version."""

import datetime
import itertools
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tapewire.operators import attention, factors, focus_sources
from tapewire.operators import keywords as kw
from tapewire.operators import report as rp
from tapewire.plans import news_jobs, ranking_jobs, research_jobs
from tapewire.sources.tables import read_table
from tests.conftest import scale_dir
from tests.fixtures import local

A_DAY = datetime.timedelta(days=1)


def _spells(listings, links):
    found = []
    for code, rows in itertools.groupby(sorted(set(listings), key=lambda r: (r[0], r[2])), key=lambda r: r[0]):
        spells = []
        for row in rows:
            if spells and row[2] - spells[-1][-1][2] <= A_DAY:
                spells[-1].append(row)
            else:
                spells.append([row])
        for spell in spells:
            start, end = spell[0][2], spell[-1][2]
            times = [t for c, t in links if c == code]
            ranks = [r[3] for r in spell if r[3] is not None]
            before, during = sum(start - A_DAY <= t < start for t in times), sum(start <= t <= end for t in times)
            found.append((code, start, end, len({r[1] for r in spell}), min(ranks, default=None), before, during))
    return sorted(found, key=str)


def test_spells_equal_a_plain_walk_through_the_listings(spark):
    data = scale_dir("sf0.01")
    listings = ranking_jobs.snapshot_rows(spark, data).select("code", "seq", "poll_ts", "rank")
    links = research_jobs.stock_news_links(spark, data).select("code", "poll_ts")
    want = _spells([tuple(r) for r in listings.collect()], [tuple(r) for r in links.collect()])
    assert sorted((tuple(r) for r in research_jobs.hot_stock_spells(spark, data).collect()), key=str) == want


def test_spells_end_after_exactly_a_day(spark):
    at = lambda text, micros=0: local(text) + datetime.timedelta(microseconds=micros)
    listings = [("a", 1, at("2024-03-01 10:00:00"), None), ("a", 2, at("2024-03-02 10:00:00"), None), ("a", 3, at("2024-03-03 10:00:00", 1), 7), ("a", 3, at("2024-03-03 10:00:00", 1), 9)]
    links = [("a", at("2024-02-29 10:00:00")), ("a", at("2024-02-29 10:00:00", -1)), ("a", at("2024-03-02 10:00:00")), ("a", at("2024-03-02 10:00:00", 1)), ("b", at("2024-03-01 10:00:00"))]
    frames = spark.createDataFrame(listings, "code string, seq long, poll_ts timestamp, rank int"), spark.createDataFrame(links, "code string, poll_ts timestamp")
    got = [tuple(r)[3:] for r in attention.hot_stock_spells(*frames).orderBy("started_ts").collect()]
    # The story at the last listing of the first spell is a microsecond too old for the second.
    assert got == [(2, None, 1, 1), (1, 7, 1, 0)]
    assert attention.hot_stock_spells(frames[0].where("false"), frames[1]).count() == 0


def _pairs(text):
    bare = "".join((text or "").split())
    return {bare[k : k + 2] for k in range(len(bare) - 1)}


def test_focus_items_find_the_story_they_share_most_with(spark):
    data = scale_dir("sf0.01")
    shown = defaultdict(list)
    for r in news_jobs.recent_news(spark, data).collect():
        shown[r.run_id].append(r)
    answers = rp.analysis_parse(rp.latest_answers(read_table(spark, data, "model_responses"))).cache()
    run_of = {r.request_id: r.run_id for r in rp.answer_runs(answers, read_table(spark, data, "report_runs")).collect()}
    want = []
    for a in answers.collect():
        for k, item in enumerate(a.news_summary, 1):
            run, pairs = run_of.get(a.request_id), _pairs(item)
            scored = [(len(pairs & _pairs(s.content)) / len(pairs), s.position, s.datetime, s.content) for s in shown.get(run, []) if pairs & _pairs(s.content)]
            overlap, *story = max(scored, key=lambda s: s[:2], default=(0.0, None, None, None))
            want.append((a.request_id, k, item, run, *story, overlap))
    got = [tuple(r) for r in research_jobs.focus_item_sources(spark, data).collect()]
    assert want and Counter(got) == Counter(want)


def test_focus_items_without_run_or_pairs(spark):
    # Made-up answers and stories.
    moment = local("2024-03-04 08:00:00")
    answers = spark.createDataFrame(
        [("r", moment.date(), moment, ["😀a 😀", "x", None, "AB"]), ("s", datetime.date(2024, 1, 1), moment, ["😀a"])],
        "request_id string, report_date date, answered_ts timestamp, news_summary array<string>",
    )
    runs = spark.createDataFrame([(1, moment.date(), moment)], "run_id long, report_date date, as_of_ts timestamp")
    shown = spark.createDataFrame([(1, 1, "t", "😀\na"), (1, 2, None, "😀a x"), (1, 3, "t", "ab")], "run_id long, position int, datetime string, content string")
    got = {(r.request_id, r.item_no): (r.run_id, r.position, r.overlap) for r in focus_sources.focus_item_sources(answers, runs, shown).collect()}
    assert got == {("r", 1): (1, 2, 0.5), ("r", 2): (1, None, 0.0), ("r", 3): (1, None, 0.0), ("r", 4): (1, None, 0.0), ("s", 1): (None, None, 0.0)}


def test_factor_ranks_against_next_moves(spark):
    import pandas as pd

    draw = random.Random(3)
    days = [datetime.date(2024, 3, d) for d in (1, 4, 5, 6, 14)]  # more than a week before the last
    codes = [f"60000{k}" for k in range(8)]
    quotes = [(c, local(f"{d} {h}:00:00"), s, draw.choice([1.0, 2.0, 4.0, 5.0])) for d in days for c in codes for h, s in (("09", 1), ("15", 2), ("15", 3)) if draw.random() < 0.8]
    panel = [(d, c, *(draw.choice([0, 1, 2, 3]) for _ in range(2)), draw.choice([None, 1, 2]), 1.5, draw.randint(0, 9), 0, draw.choice([None, -1.0, 0.5])) for d in days for c in codes]
    schema = "day date, code string, news_stories long, listings long, best_rank int, mean_heat double, forum_titles long, verdicts long, sentiment double"
    got = factors.factor_backtest(spark.createDataFrame(panel, schema), spark.createDataFrame(quotes, "code string, at timestamp, seq long, price double")).collect()

    close = {}
    for c, at, seq, price in sorted(quotes, key=lambda q: q[1:3]):
        close[c, (at + datetime.timedelta(hours=8)).date()] = price
    next_change, market = {}, defaultdict(list)
    for (c, d), price in close.items():
        later = [x for k, x in close if k == c and x > d]
        if later and (min(later) - d).days <= 7:
            next_change[d, c] = close[c, min(later)] / price - 1
            market[min(later)].append(close[c, min(later)] / price - 1)
    want = {}
    for k, factor in enumerate(factors.FACTORS, 2):
        for d in days:
            both = [(row[k], next_change[d, row[1]]) for row in panel if row[0] == d and row[k] is not None and (d, row[1]) in next_change]
            if len(both) >= 2:
                ranks = pd.DataFrame(both, dtype=float).rank()
                ic = None if (ranks.nunique() == 1).any() else ranks[0].corr(ranks[1])
                want[d, factor] = (len(both), ic, sum(market[d]) / len(market[d]) if market[d] else None)
    assert {(r.day, r.factor) for r in got} == set(want) and len(got) == len(want) > 15
    for r in got:
        assert (r.stocks, r.rank_ic, r.market_change) == pytest.approx(want[r.day, r.factor])


def test_rising_terms_equal_a_plain_count(spark):
    data = scale_dir("sf0.001")
    stories, totals = defaultdict(Counter), Counter()
    for r in news_jobs.news_dedup_daily(spark, data).collect():
        totals[r.day] += 1
        runs = re.findall("[一-\u9fff]+", r.digest or "")
        stories[r.day].update({run[k : k + n] for run in runs for n in range(2, 6) for k in range(len(run) - n + 1)})
    keywords = kw.load_keywords(read_table(spark, data, "keyword_lines"))
    want = []
    for day, counts in stories.items():
        week = [day - k * A_DAY for k in range(1, 8)]
        previous_total = sum(totals[d] for d in week)
        longer = Counter()
        for run, n in counts.items():
            for part in (run[1:], run[:-1]):
                longer[part] = max(longer[part], n)
        rises = []
        for term, n in counts.items():
            if previous_total and len(term) < 5 and 10 * longer[term] < 9 * n and not any(k in term for k in keywords):
                previous = sum(stories[d][term] for d in week if d in stories)
                rise = Fraction(n, totals[day]) - Fraction(previous, previous_total)
                if rise > 0:
                    rises.append((-rise, term, n, totals[day], previous, previous_total))
        want += [(day, k, *row[1:], pytest.approx(float(-row[0]))) for k, row in enumerate(sorted(rises)[:20], 1)]
    got = [tuple(r) for r in research_jobs.new_keyword_candidates(spark, data).orderBy("day", "position").collect()]
    assert len(got) > 20 and got == sorted(want, key=lambda r: r[:2])
