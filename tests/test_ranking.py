import datetime
import json

from tapewire.operators import ranking as rk
from tests.fixtures import local, payloads

DAY = datetime.date(2024, 1, 1)


def _rank_body(scs):
    data = [({"rk": i + 1, "mainForce": 1.5} if sc is None else {"sc": sc, "rk": i + 1}) for i, sc in enumerate(scs)]
    return json.dumps({"globalId": "g", "status": 0, "data": data})


def _quotes(spark):
    # Made-up quote lookups.
    rows = [
        (1, local("2024-01-01 08:00:00"), "sz000123", 200, 'var hq_str_sz000123="甲公司,1.0,2.0";\n'),
        (2, local("2024-01-01 08:00:00"), "sh600001", 200, 'var hq_str_sh600001="abcdefghij,1.0";\n'),
        (3, local("2024-01-01 08:00:00"), "sz300001", 200, 'var hq_str_sz300001="";\n'),
        (4, local("2024-01-01 08:00:00"), "bj430001", 200, 'var hq_str_bj430001="乙公司,2.0";\n'),
        (5, local("2024-01-01 08:00:00"), "sh900001", 200, 'var hq_str_sh900001="丙公司,2.0";\n'),
        (6, local("2024-01-01 08:00:00"), "sz000123", 403, ""),
    ]
    return payloads(spark, rows, "quote_payloads")


def test_codes_and_names(spark):
    scs = ["SZ000123", "SH600001", "SZ300001", "430001", "SH900001", "BJ830001", "sz000123", "SZ12345", None, " SZ000124 "]
    polls = payloads(spark, [(10, local("2024-01-01 09:00:00"), None, 200, _rank_body(scs))], "rank_payloads")
    names = rk.latest_names(rk.valid_quotes(_quotes(spark)))
    rows = rk.rank_snapshot_rows(rk.rank_feed_parse(polls), names).collect()
    got = sorted((r.pos, r.code, r.name) for r in rows)
    assert got == [
        (0, "000123", "甲公司"),
        (1, "600001", "未知股票"),
        (2, "300001", "未知股票"),
        (3, "430001", "乙公司"),
        (4, "900001", "未知股票"),
        (9, "000124", "未知股票"),
    ]
    heat = {r.pos: r.heat for r in rk.rank_feed_parse(polls).collect()}
    assert heat[8] == 1.5 and heat[0] == 0.0
    rejects = {r.pos: (r.cleaned, r.reason) for r in rk.rank_entry_rejects(rk.rank_feed_parse(polls)).collect()}
    assert rejects == {5: ("BJ830001", "bj_marker"), 6: ("sz000123", "not_six_digits"), 7: ("12345", "not_six_digits"), 8: (None, "missing")}
    with_bj = rk.rank_snapshot_rows(rk.rank_feed_parse(polls), names, ("SZ", "SH", "BJ")).collect()
    assert {r.code for r in with_bj} - {r.code for r in rows} == {"830001"}


def test_quote_reasons(spark):
    got = {r.seq: r.reason for r in rk.quote_checks(_quotes(spark)).collect()}
    assert got == {1: None, 2: "name_length", 3: "no_comma", 4: None, 5: None, 6: "status"}


def test_symbols(spark):
    from tapewire.functions.codes import padded_code, symbol_of

    df = spark.createDataFrame([("123",), ("6000011",), ("600001",), ("900001",), ("830001",)], "c string")
    got = [r[0] for r in df.select(symbol_of(padded_code(df["c"]))).collect()]
    assert got == ["sz000123", "sh6000011", "sh600001", "900001", "bj830001"]


def _snapshots(spark, polls):
    rows = []
    for seq, t, codes in polls:
        for pos, c in enumerate(codes):
            rows.append((DAY, local(t), seq, pos, pos + 1, c, "n" + c, 0.0, local(t)))
    return spark.createDataFrame(rows, "day date, snapshot_ts timestamp, seq long, pos int, rank int, code string, name string, heat double, poll_ts timestamp")


def test_watchlist_first_and_latest(spark):
    snaps = _snapshots(spark, [(1, "2024-01-01 09:00:00", ["600001", "600002", "600003"]), (2, "2024-01-01 09:05:00", ["600003", "600001", "600004"])])
    first = [r.code for r in rk.watchlist_top_n(snaps, 5).orderBy("position").collect()]
    latest = [r.code for r in rk.watchlist_latest(snaps, 5).orderBy("position").collect()]
    assert first == ["600001", "600002", "600003", "600003", "600001"]
    assert latest == ["600003", "600001", "600004"]
    watched = {r.code: r.position for r in rk.watched_stocks(rk.watchlist_top_n(snaps, 5)).collect()}
    assert watched == {"600001": 1, "600002": 2, "600003": 3}


def test_board_day_fallback_and_cutoff(spark):
    rows = []
    for seq, (day, t) in enumerate([("2024-01-05", "2024-01-05 09:00:00"), ("2024-01-04", "2024-01-04 09:00:00"),
                                     ("2024-01-08", "2024-01-07 23:00:00"), ("2024-01-11", "2024-01-11 12:00:00")]):
        rows.append((datetime.date.fromisoformat(day), local(t), seq, 0, 1, "600001", "x", 0.0, local(t)))
    snaps = spark.createDataFrame(rows, "day date, snapshot_ts timestamp, seq long, pos int, rank int, code string, name string, heat double, poll_ts timestamp")
    runs = spark.createDataFrame(
        [(1, datetime.date(2024, 1, 5), local("2024-01-05 10:00:00")),
         (2, datetime.date(2024, 1, 6), local("2024-01-06 06:00:00")),
         (3, datetime.date(2024, 1, 10), local("2024-01-10 06:00:00")),
         (4, datetime.date(2024, 1, 11), local("2024-01-11 06:00:00"))],
        "run_id long, report_date date, as_of_ts timestamp")
    got = {r.run_id: r.board_day for r in rk.board_day_fallback(runs, snaps).collect()}
    assert got == {1: datetime.date(2024, 1, 5), 2: datetime.date(2024, 1, 5), 3: None, 4: None}


def test_rename_log(spark):
    rows = [(i, local(f"2024-01-0{i} 08:00:00"), "sh600001", 200, f'var hq_str_sh600001="{n},1";') for i, n in
            [(1, "甲"), (2, "甲"), (3, "ST甲"), (4, "ST甲"), (5, "甲")]]
    log = rk.stock_rename_log(rk.valid_quotes(payloads(spark, rows, "quote_payloads"))).orderBy("seq").collect()
    assert [(r.seq, r.old_name, r.new_name) for r in log] == [(1, None, "甲"), (3, "甲", "ST甲"), (5, "ST甲", "甲")]


def test_asof_names_follow_renames(spark):
    quotes = payloads(spark, [
        (1, local("2024-01-01 08:00:00"), "sh600001", 200, 'var hq_str_sh600001="甲,1";'),
        (2, local("2024-01-03 08:00:00"), "sh600001", 200, 'var hq_str_sh600001="ST甲,1";'),
    ], "quote_payloads")
    rows = []
    for seq, t in [(10, "2024-01-01 07:00:00"), (11, "2024-01-01 09:00:00"), (12, "2024-01-02 09:00:00"), (13, "2024-01-03 09:00:00")]:
        rows.append((local(t).date(), local(t), seq, 0, 1, "600001", "latest", 0.0, local(t)))
    snaps = spark.createDataFrame(rows, "day date, snapshot_ts timestamp, seq long, pos int, rank int, code string, name string, heat double, poll_ts timestamp")
    got = {r.seq: r.name for r in rk.asof_names(snaps, rk.valid_quotes(quotes)).collect()}
    assert got == {10: "未知股票", 11: "甲", 12: "甲", 13: "ST甲"}


def test_block_splits_do_not_change_results(spark):
    from collections import Counter

    from tapewire.operators import feed_health as fh
    from tapewire.sources.tables import read_table
    from tests.conftest import scale_dir

    d = scale_dir("sf0.01")
    valid = rk.valid_quotes(read_table(spark, d, "quote_payloads"))
    one = Counter(map(tuple, rk.stock_rename_log(valid, block_width=1 << 62).collect()))
    for width in (1, 7, 1000):
        assert Counter(map(tuple, rk.stock_rename_log(valid, block_width=width).collect())) == one
    p = read_table(spark, d, "news_payloads").select("seq", "fetched_ts").dropDuplicates(["seq"])
    whole = {r.seq: r.late for r in fh.flag_late(p, width=1 << 62).collect()}
    for width in (1, 5, 64):
        assert {r.seq: r.late for r in fh.flag_late(p, width=width).collect()} == whole
    assert sum(whole.values()) >= 1


def test_exchange_symbol_and_name_lookup(spark):
    df = spark.createDataFrame([("123",), ("6000011",), ("900001",), ("000123",)], "code string")
    got = [(r.exchange, r.symbol) for r in rk.exchange_symbol(df).collect()]
    assert got == [("sz", "sz000123"), ("sh", "sh6000011"), (None, "900001"), ("sz", "sz000123")]
    names = spark.createDataFrame([("000123", "甲公司"), ("900001", "丙公司")], "code string, name string")
    looked = {r.code: r.name for r in rk.stock_name_lookup(df, names).collect()}
    assert looked == {"123": "未知股票", "6000011": "未知股票", "900001": "未知股票", "000123": "甲公司"}
