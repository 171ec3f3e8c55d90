import datetime

from pyspark.sql import functions as F

from tapewire.functions.jsonv import strict_json, variant_kind
from tapewire.functions.numbers import plain_double_text
from tapewire.functions.text import csv_field, html_escape, ustrip
from tapewire.functions.timecols import local_datetime_text, local_day, local_hms, parse_local_datetime
from tapewire.operators.html_links import page_links
from tapewire.sources.pipe_csv import split_records
from tests.fixtures import local


def test_local_day_and_time_ignore_session_zone(spark):
    rows = [(local("2024-03-01 00:30:05"),), (local("2024-02-29 23:59:59"),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = df.select(local_day("ts").alias("d"), local_hms("ts").alias("t"), local_datetime_text("ts").alias("x")).collect()
    assert [(r.d, r.t, r.x) for r in got] == [
        (datetime.date(2024, 3, 1), "00:30:05", "2024-03-01 00:30:05"),
        (datetime.date(2024, 2, 29), "23:59:59", "2024-02-29 23:59:59"),
    ]


def test_parse_local_datetime_needs_exact_form(spark):
    df = spark.createDataFrame([("2024-03-01 00:30:05",), ("2024-03-01 00:30",), ("x",), ("2024-03-01 00:30:05\n",)], "s string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_local_datetime("s"))).collect()]
    assert got == [int(local("2024-03-01 00:30:05").timestamp()), None, None, None]


def test_unicode_strip_keeps_bom(spark):
    df = spark.createDataFrame([("　 ab\t",), ("﻿x ",), (" \u0085",)], "s string")
    assert [r[0] for r in df.select(ustrip("s")).collect()] == ["ab", "﻿x", ""]


def test_csv_field_and_html_escape(spark):
    df = spark.createDataFrame([("a|b",), ('say "hi"',), ("plain  ",), (None,), ("x\ry",)], "s string")
    assert [r[0] for r in df.select(csv_field("s")).collect()] == ['"a|b"', '"say ""hi"""', "plain  ", "", '"x\ry"']
    df2 = spark.createDataFrame([("<b>A&B</b>",)], "s string")
    assert df2.select(html_escape("s")).first()[0] == "&lt;b&gt;A&amp;B&lt;/b&gt;"


def test_strict_json(spark):
    texts = ['{"a":1}', "{'a':1}", '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}}', "[1]", ' {"a":1} ', '{"a":1,"b"', ""]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(variant_kind(strict_json("s"))).collect()]
    assert got == ["OBJECT", None, None, None, None, "ARRAY", "OBJECT", None, None]


def test_plain_double_text_round_trips(spark):
    vals = [0.0, 24887454.0, 15867707.2, -14489523.5, 1e-7, 1e22, 100.0, 0.001]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(plain_double_text(F.col("x"))).collect()]
    assert got == ["0", "24887454", "15867707.2", "-14489523.5", "0.0000001", "10000000000000000000000", "100", "0.001"]
    assert all(float(t) == v for t, v in zip(got, vals))


def test_split_records_quoting():
    text = 'a|b|c\n1|"x|y"|z\n2|"line\nbreak"|"say ""hi"""\n\n3|short\n4|"open|never closed\nstill'
    recs = split_records(text)
    assert recs == [
        ["a", "b", "c"],
        ["1", "x|y", "z"],
        ["2", "line\nbreak", 'say "hi"'],
        ["3", "short"],
        ["4", "open|never closed\nstill"],
    ]
    assert split_records("h|v\r\n1|2\r\n") == [["h", "v"], ["1", "2"]]
    assert split_records("h|v\n1|2") == [["h", "v"], ["1", "2"]]


def test_page_links_rules():
    # Made-up forum pages for the layout rules.
    page_a = (
        "<div class='tit_01'><a href='/t1'>明天涨停吗</a></div>"
        "<div class='tit_01'><a href='/t2'>顶</a></div>"
        "<div class='x tit_01y'><a>前半段<b>粗</b>后</a></div>"
        "<td><a href='?tid=1'>准备清仓</a></td>"
    )
    assert page_links(page_a) == ["明天涨停吗", "顶", "前半段"]
    page_b = "<table><tr><td><a href='?tid=1'>准备清仓</a></td><td><a href='/u/2'>用户</a></td></tr></table>"
    assert page_links(page_b) == ["准备清仓"]
    page_c = "<div class='tit_01'><a><b>置顶公告</b></a></div><td><a href='?tid=1'>准备清仓</a></td>"
    assert page_links(page_c) == [None]
    page_d = "<td><a href='?s=thread&amp;tid=9'>  主力要涨停！\t<br>尾盘</a></td><td><a href='?tid=2'>&#128640;火箭&amp;R</a>"
    assert page_links(page_d) == ["  主力要涨停！\t", "🚀火箭&R"]
