"""Ranking stage: popularity-list polls become named snapshots, watchlists and boards.

A poll returns the 50 most-watched stocks.  Codes are cleaned to six
digits, named from quote lookups, and each poll is stored as a snapshot.
The first rows of a day's earliest snapshots pick the stocks to watch;
the report's board takes the first rows of the report day's (or the day
before's) ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewire.functions.codes import code_of_symbol, exchange_of, symbol_of
from tapewire.functions.jsonv import strict_json, strict_json_part, variant_kind, with_parsed
from tapewire.functions.text import UNKNOWN_STOCK, ustrip
from tapewire.functions.timecols import local_day

DEFAULT_MARKERS = ("SZ", "SH")
SIX_DIGITS = r"^[0-9]{6}\z"
SNAPSHOT_COLUMNS = ["day", "snapshot_ts", "seq", "pos", "rank", "code", "name", "heat"]


# ---------------------------------------------------------------- payloads


def classify_rank_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads plus ``reason`` why a payload gives no entries (null when it gives some).

    'status' for non-200, 'bad_json' when the body is not one strict JSON
    object, 'no_data' when data is absent, null or not an array,
    'empty_data' when it is empty.  ``entries`` holds the listed entries, so
    counts need no second parse.
    """
    ok = F.col("status") == 200
    parsed = with_parsed(payloads, _doc=F.when(ok, strict_json(F.col("body"))))
    data = F.try_variant_get(F.col("_doc"), "$.data", "array<variant>")
    reason = (
        F.when(~ok, F.lit("status"))
        .when(F.col("_doc").isNull() | (variant_kind(F.col("_doc")) != "OBJECT"), F.lit("bad_json"))
        .when(data.isNull(), F.lit("no_data"))
        .when(F.size(data) == 0, F.lit("empty_data"))
    )
    return parsed.withColumn("reason", reason).withColumn("entries", _entries(data)).drop("_doc")


def _entries(data: Column) -> Column:
    def entry(e: Column) -> Column:
        return F.struct(
            F.try_variant_get(e, "$.sc", "string").alias("sc"),
            F.try_variant_get(e, "$.rk", "int").alias("rk"),
            F.coalesce(F.try_variant_get(e, "$.mainForce", "double"), F.lit(0.0)).alias("heat"),
        )

    return F.transform(data, entry)


def rank_items(payloads: DataFrame) -> DataFrame:
    """One row per element of ``data`` of each readable poll; landed copies are not removed."""
    data = F.when(F.col("status") == 200, strict_json_part("body", ".data", "array<struct<sc:string,rk:int,mainForce:double>>"))
    entry = lambda e: F.struct(e["sc"].alias("sc"), e["rk"].alias("rk"), F.coalesce(e["mainForce"], F.lit(0.0)).alias("heat"))
    return _entry_rows(payloads, F.transform(data, entry))


def listed_entries(polls: DataFrame) -> DataFrame:
    """One row per element of each poll's ``entries``."""
    return _entry_rows(polls, F.col("entries"))


def _entry_rows(polls: DataFrame, entries: Column) -> DataFrame:
    # A parse is exploded as it is: Spark filters on a named column first, which would repeat the parse.
    items = polls.select("seq", "fetched_ts", F.posexplode(entries).alias("pos", "e"))
    return items.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        F.col("fetched_ts").alias("poll_ts"),
        local_day(F.col("fetched_ts")).alias("day"),
        "e.sc",
        "e.rk",
        "e.heat",
    )


def rank_feed_parse(payloads: DataFrame) -> DataFrame:
    """Entries keyed (seq, pos); a poll landed twice is read once."""
    return rank_items(payloads).dropDuplicates(["seq", "pos"])


# ---------------------------------------------------------------- codes


def cleaned_code(sc: Column, markers=DEFAULT_MARKERS) -> Column:
    """Delete each exchange marker wherever it occurs, in order, then strip white space."""
    c = sc
    for m in markers:
        c = F.replace(c, F.lit(m), F.lit(""))
    return ustrip(c)


def rank_entry_rejects(entries: DataFrame, markers=DEFAULT_MARKERS) -> DataFrame:
    """Entries dropped by code cleaning, with the cleaned code and why."""
    cleaned = cleaned_code(F.col("sc"), markers)
    return (
        entries.withColumn("cleaned", cleaned)
        .where(F.col("sc").isNull() | ~F.col("cleaned").rlike(SIX_DIGITS))
        .select(
            "seq",
            "pos",
            "day",
            "sc",
            "cleaned",
            "rk",
            F.when(F.col("sc").isNull(), F.lit("missing"))
            .when(F.col("sc").contains("BJ"), F.lit("bj_marker"))
            .otherwise(F.lit("not_six_digits"))
            .alias("reason"),
        )
    )


# ---------------------------------------------------------------- names


def quote_checks(quotes: DataFrame) -> DataFrame:
    """Quote lookups with ``code``, ``name`` and ``reason`` (null for a valid lookup).

    A lookup is valid when it answered 200, its body holds '="', the piece
    after it holds a comma, and the text before that comma has 1 to 9
    characters (leading spaces count).  reason names the first failed test.
    """
    piece = F.split_part(F.col("body"), F.lit('="'), F.lit(2))
    name = F.split_part(piece, F.lit(","), F.lit(1))
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(~F.col("body").contains('="'), F.lit("no_quote"))
        .when(~piece.contains(","), F.lit("no_comma"))
        .when((F.length(name) < 1) | (F.length(name) > 9), F.lit("name_length"))
    )
    return quotes.select(
        "seq",
        "fetched_ts",
        F.col("key").alias("symbol"),
        "status",
        code_of_symbol(F.col("key")).alias("code"),
        name.alias("name"),
        reason.alias("reason"),
    )


def valid_quotes(quotes: DataFrame) -> DataFrame:
    return quote_checks(quotes).where(F.col("reason").isNull()).drop("reason", "status")


def latest_names(valid: DataFrame) -> DataFrame:
    """Per code, the name, symbol, seq and time of its valid lookup with the greatest seq.

    One aggregation with a map-side partial step: a heavily quoted code is
    reduced before the shuffle.
    """
    best = F.max_by(F.struct("name", "symbol", "seq", F.col("fetched_ts").alias("name_ts")), F.col("seq"))
    return valid.groupBy("code").agg(best.alias("b")).select("code", "b.name", "b.symbol", "b.seq", "b.name_ts")


def merge_names(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: a code's stored row changes only for a row with a greater seq; re-merging changes nothing."""
    cols = ["code", "name", "symbol", "seq", "name_ts"]
    both = stored.select(*cols).unionByName(updates.select(*cols))
    best = F.max_by(F.struct(*cols[1:]), F.col("seq"))
    return both.groupBy("code").agg(best.alias("b")).select("code", "b.name", "b.symbol", "b.seq", "b.name_ts")


def stock_rename_log(valid: DataFrame, block_width: int | None = None) -> DataFrame:
    """Each code's first valid name and every later change of it, in seq order.

    The previous name of a lookup comes from a window per (code, seq
    block); the first lookup of a block takes the last name of the code's
    earlier blocks, found through a per-(code, block) aggregate.  A code
    quoted very often is thus split over many tasks.
    """
    from tapewire.operators.feed_health import block_width_of

    one = valid.dropDuplicates(["seq"])
    width = block_width if block_width is not None else block_width_of(one)
    b = one.withColumn("_blk", F.floor(F.col("seq") / F.lit(width)).cast("long"))
    w = Window.partitionBy("code", "_blk").orderBy("seq")
    last_of_block = b.groupBy("code", "_blk").agg(F.max_by("name", "seq").alias("_last"))
    earlier = Window.partitionBy("code").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_block.select("code", "_blk", F.last("_last").over(earlier).alias("_carried"))
    prev = F.coalesce(F.lag("name").over(w), F.col("_carried"))
    first = F.lag("seq").over(w).isNull() & F.col("_carried").isNull()
    return (
        b.join(carried, ["code", "_blk"])
        .withColumn("old_name", prev)
        .withColumn("_first", first)
        .where(F.col("_first") | ~F.col("old_name").eqNullSafe(F.col("name")))
        .select("code", "seq", F.col("fetched_ts").alias("changed_ts"), "old_name", F.col("name").alias("new_name"))
    )


# ---------------------------------------------------------------- snapshots


def six_digit_names(names: DataFrame) -> DataFrame:
    """Name rows whose code is six ASCII digits.

    Only these can meet a cleaned ranking code, and there are at most
    10**6 of them, which bounds the broadcast side of the name lookup.
    """
    return names.where(F.col("code").rlike(SIX_DIGITS)).select(F.col("code").alias("_code"), F.col("name").alias("_name"))


def exchange_symbol(df: DataFrame, code: str = "code") -> DataFrame:
    """Add ``exchange`` and ``symbol`` for a code column, zero-filling short codes to six digits first."""
    from tapewire.functions.codes import padded_code

    c = padded_code(F.col(code))
    return df.withColumn("exchange", exchange_of(c)).withColumn("symbol", symbol_of(c))


def stock_name_lookup(df: DataFrame, names: DataFrame, code: str = "code") -> DataFrame:
    """Add ``name``: the code's latest valid name when the code has an exchange, else the unknown-stock name.

    A left lookup against the six-digit name table, broadcast under its
    10**6-row bound; rows never drop.
    """
    named = df.join(F.broadcast(six_digit_names(names)), df[code] == F.col("_code"), "left").drop("_code")
    known = exchange_of(F.col(code)).isNotNull() & F.col("_name").isNotNull()
    return named.withColumn("name", F.when(known, F.col("_name")).otherwise(F.lit(UNKNOWN_STOCK))).drop("_name")


def rank_snapshot_rows(entries: DataFrame, names: DataFrame, markers=DEFAULT_MARKERS) -> DataFrame:
    """Kept entries with their six-digit code, name and second-precision snapshot time.

    Entries without sc, or whose cleaned code is not six ASCII digits, are
    dropped.  The name comes from the latest valid lookup of the code when
    the code has an exchange; otherwise the stock is unknown.  ``poll_ts``
    is kept for cut-off tests.
    """
    kept = entries.where(F.col("sc").isNotNull()).withColumn("code", cleaned_code(F.col("sc"), markers))
    kept = kept.where(F.col("code").rlike(SIX_DIGITS))
    named = stock_name_lookup(kept, names)
    return named.select(
        "day",
        F.date_trunc("second", F.col("poll_ts")).alias("snapshot_ts"),
        "seq",
        "pos",
        F.col("rk").alias("rank"),
        "code",
        "name",
        "heat",
        "poll_ts",
    )


def asof_names(snapshots: DataFrame, valid: DataFrame) -> DataFrame:
    """Name each snapshot row as of its poll: the latest valid lookup of its code at or before poll_ts.

    A backward as-of join done in two skew-safe steps.  Within a (code,
    day) a window over the day's lookups and rows finds the latest lookup
    before each row; for rows with none, the last lookup of the code's
    previous days comes from a per-(code, day) aggregate, whose window per
    code spans only one row per day.  No group ever holds more than one
    code-day, however popular the code, and the snapshot rows travel
    through the window themselves, so nothing is joined back on (seq, pos).
    """
    q = valid.where(F.col("code").rlike(SIX_DIGITS)).select(
        "code", local_day(F.col("fetched_ts")).alias("day"), F.col("fetched_ts").alias("t"),
        F.col("seq").alias("q_seq"), F.col("name").alias("q_name"), F.lit(0).alias("kind"),
    )
    rows = snapshots.withColumn("t", F.col("poll_ts")).withColumn("kind", F.lit(1))
    events = rows.unionByName(q, allowMissingColumns=True)
    # At equal times a lookup counts before the row; among lookups the greater seq is later.
    w = Window.partitionBy("code", "day").orderBy("t", "kind", "q_seq").rowsBetween(Window.unboundedPreceding, 0)
    in_day = (
        events.withColumn("same_day_name", F.last("q_name", ignorenulls=True).over(w))
        .where(F.col("kind") == 1)
        .drop("t", "kind", "q_seq", "q_name")
    )
    day_last = q.groupBy("code", "day").agg(F.max_by("q_name", F.struct("t", "q_seq")).alias("day_last"))
    # Days with rows but no lookups of their own still carry the prior days' name.
    days = snapshots.select("code", "day").distinct().join(day_last, ["code", "day"], "full")
    earlier = Window.partitionBy("code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("code", "day", F.last("day_last", ignorenulls=True).over(earlier).alias("prior_name"))
    named = in_day.join(carried, ["code", "day"], "left")
    asof = F.coalesce("same_day_name", "prior_name")
    name = F.when(exchange_of(F.col("code")).isNotNull() & asof.isNotNull(), asof).otherwise(F.lit(UNKNOWN_STOCK))
    return named.withColumn("name", name).drop("same_day_name", "prior_name")


# ---------------------------------------------------------------- watchlists and boards


def watchlist_top_n(snapshots: DataFrame, n: int = 5) -> DataFrame:
    """Per day, the first ``n`` rows by (snapshot_ts, seq, pos): the day's earliest snapshots.

    A short earliest snapshot spills into the next, so a code can repeat.
    The row_number filter becomes a window group limit that Spark applies
    partially before the shuffle.
    """
    w = Window.partitionBy("day").orderBy("snapshot_ts", "seq", "pos")
    return (
        snapshots.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("day", F.col("position").cast("int").alias("position"), "code", "name", symbol_of(F.col("code")).alias("symbol"))
    )


def _first_rows(rows: DataFrame, group: str, order: list, together: str, n: int) -> DataFrame:
    """Each group's first ``n`` rows in order, numbered by ``position``, of those that share ``together`` with its very first.

    ``order`` puts these in front.  The limit applies before the shuffle, and
    nothing is joined back, so the rows are computed once.
    """
    limited = rows.withColumn("position", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("position") <= n)
    lead = F.first(together).over(Window.partitionBy(group).orderBy("position"))
    return limited.withColumn("_lead", lead).where(F.col("_lead") == F.col(together)).drop("_lead").withColumn("position", F.col("position").cast("int"))


def watchlist_latest(snapshots: DataFrame, n: int = 5) -> DataFrame:
    """Per day, the first ``n`` rows (pos order) of the day's latest snapshot."""
    rows = _first_rows(snapshots, "day", [F.desc("snapshot_ts"), F.desc("seq"), "pos"], "seq", n)
    return rows.select("day", "position", "code", "name", symbol_of(F.col("code")).alias("symbol"))


def watched_stocks(watchlist: DataFrame) -> DataFrame:
    """One row per (day, code) of a watchlist, keeping the lowest position."""
    best = F.min(F.struct("position", "name", "symbol")).alias("b")
    return watchlist.groupBy("day", "code").agg(best).select("day", "code", "b.position", "b.name", "b.symbol")


def watchlist_frequency(watchlist: DataFrame) -> DataFrame:
    """Per code: days on the watchlist, best position, first and last day, and its latest name."""
    return watchlist.groupBy("code").agg(
        F.max_by("name", F.struct(F.col("day"), -F.col("position"))).alias("name"),
        F.countDistinct("day").alias("days"),
        F.min("position").alias("best_position"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    ).select("code", "name", "days", F.col("best_position").cast("int"), "first_day", "last_day")


def board_day_fallback(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per report run: the report date if it has a ranking polled by the cut-off, else the day before, else null.

    Snapshots shrink to each day's first poll time before meeting the runs.
    """
    first_poll = snapshots.groupBy("day").agg(F.min("poll_ts").alias("first_poll"))
    cand = runs.select("run_id", "report_date", "as_of_ts", F.explode(F.array(F.lit(0), F.lit(1))).alias("back"))
    cand = cand.withColumn("day", F.date_sub("report_date", F.col("back")))
    ok = cand.join(first_poll, "day").where(F.col("first_poll") <= F.col("as_of_ts"))
    best = ok.groupBy("run_id").agg(F.max("day").alias("board_day"))
    return runs.join(best, "run_id", "left").select("run_id", "report_date", "board_day")


def _board(runs: DataFrame, snapshots: DataFrame, order: list, together: str, n: int) -> DataFrame:
    """First rows per run of the snapshots polled by its cut-off, those of the report date before those of the day before."""
    offered = runs.select("run_id", "report_date", "as_of_ts", F.explode(F.array("report_date", F.date_sub("report_date", 1))).alias("board_day"))
    seen = snapshots.join(offered, F.col("day") == F.col("board_day")).where(F.col("poll_ts") <= F.col("as_of_ts"))
    return _first_rows(seen, "run_id", [F.desc("day"), *order], together, n).select("run_id", "report_date", "position", "code", "name", "heat")


def board_top_n(runs: DataFrame, snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Each run's board: the first ``n`` rows of its board day by (snapshot_ts, seq, pos), renumbered from 1."""
    return _board(runs, snapshots, ["snapshot_ts", "seq", "pos"], "day", n)


def board_top_n_latest(runs: DataFrame, snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Each run's board from the latest snapshot polled by its cut-off, first ``n`` rows by pos."""
    return _board(runs, snapshots, [F.desc("snapshot_ts"), F.desc("seq"), "pos"], "seq", n)


def rank_name_gaps(snapshots: DataFrame) -> DataFrame:
    """Per day and code shown as unknown: how often listed, its best rank, and whether it has an exchange."""
    return (
        snapshots.where(F.col("name") == UNKNOWN_STOCK)
        .groupBy("day", "code")
        .agg(F.count(F.lit(1)).alias("listings"), F.min("rank").alias("best_rank"))
        .withColumn("has_exchange", exchange_of(F.col("code")).isNotNull())
    )


def rank_movers_daily(snapshots: DataFrame) -> DataFrame:
    """Per day and listed code: best rank, the previous calendar day's best rank, and the climb.

    climb = previous_best - best_rank, positive for a stock moving up the
    popularity list; null when the code was not listed (or unranked) the
    day before.  Both sides are reduced to one row per (day, code) with a
    partial aggregation before they meet in an equi-join.
    """
    ranked = snapshots.where(F.col("rank").isNotNull())
    daily = ranked.groupBy("day", "code").agg(
        F.min("rank").alias("best_rank"),
        F.count(F.lit(1)).alias("listings"),
        F.max_by("name", F.struct("snapshot_ts", "seq", "pos")).alias("name"),
    )
    prev = daily.select(F.date_add("day", 1).alias("day"), "code", F.col("best_rank").alias("previous_best"))
    return daily.join(prev, ["day", "code"], "left").select(
        "day",
        "code",
        "name",
        F.col("best_rank").cast("int").alias("best_rank"),
        F.col("previous_best").cast("int").alias("previous_best"),
        (F.col("previous_best") - F.col("best_rank")).cast("int").alias("climb"),
        "listings",
    )
