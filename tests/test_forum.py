import datetime

from tapewire.operators import forum as fo
from tapewire.plans.forum_jobs import posts_of
from tests.fixtures import local, payloads


def _page(html: str) -> bytes:
    return html.encode("gbk", errors="xmlcharrefreplace")


def test_extract_clean_and_first_n(spark):
    # Made-up forum pages.
    links = "".join(f"<div class='tit_01'><a href='/t{i}'>{'短' if i == 1 else f'第{i}条帖子'}</a></div>" for i in range(25))
    pages = payloads(spark, [
        (1, local("2024-01-01 23:30:00"), "sh600001", 200, _page("<html><body>" + links + "</body></html>")),
        (2, local("2024-01-01 23:30:00"), "sh600002", 200, _page("<div class='tit_01'><a>明天涨停吗</a></div><div class='tit_01'><a>顶</a></div><div class='tit_01'><a>　继续持有　</a></div>")),
        (3, local("2024-01-01 23:30:00"), "sh600003", 404, b""),
        (4, local("2024-01-01 23:30:00"), "sh600004", 200, b""),
        (5, local("2024-01-01 23:30:00"), "sh600005", 200, _page("<p>nothing</p>")),
        (6, local("2024-01-01 23:30:00"), "sh600006", 200, b"\xff\xfe<div class='tit_01'><a>\x81</a></div>"),
    ], "forum_pages")
    links_df = fo.forum_link_extract(pages)
    titles = fo.post_title_clean(links_df)
    t1 = sorted((r.rank, r.title) for r in titles.where("seq = 1").collect())
    assert [r for r, _ in t1] == [1] + list(range(3, 21))
    t2 = sorted((r.rank, r.title) for r in titles.where("seq = 2").collect())
    assert t2 == [(1, "明天涨停吗"), (3, "继续持有")]
    q = {r.seq: (r.reason, r.links) for r in fo.page_quarantine(pages, links_df).collect()}
    assert q == {3: ("status", 0), 4: ("empty", 0), 5: ("no_links", 0), 6: ("no_titles", 1)}
    watched = spark.createDataFrame([(datetime.date(2024, 1, 1), "600001", 1, "甲", "sh600001")], "day date, code string, position int, name string, symbol string")
    posts = posts_of(pages, watched)
    first = fo.posts_first_n(posts, 10).orderBy("position").collect()
    assert [r.rank for r in first] == [1, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    digest = fo.post_digest(fo.posts_first_n(posts, 10)).first()
    assert digest.stocks == 1 and digest.titles == 10
    assert digest.digest.startswith("\n=== 甲 ===\n第0条帖子\n第2条帖子\n") and digest.digest.endswith("第10条帖子\n")


def test_latest_page_with_titles_wins(spark):
    pages = payloads(spark, [
        (1, local("2024-01-01 23:30:00"), "sh600001", 200, _page("<div class='tit_01'><a>旧的标题</a></div>")),
        (2, local("2024-01-01 23:40:00"), "sh600001", 200, _page("<div class='tit_01'><a>新的标题</a></div>")),
        (3, local("2024-01-01 23:50:00"), "sh600001", 200, _page("<p>no links</p>")),
    ], "forum_pages")
    watched = spark.createDataFrame([(datetime.date(2024, 1, 1), "600001", 1, "甲", "sh600001")], "day date, code string, position int, name string, symbol string")
    posts = posts_of(pages, watched).collect()
    assert [(r.seq, r.title) for r in posts] == [(2, "新的标题")]
