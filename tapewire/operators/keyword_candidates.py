"""Terms that the news suddenly uses more and that the keyword list doesn't catch yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The common block of Chinese characters; terms are made of these alone.
CHARACTER = r"[\x{4E00}-\x{9FFF}]"
SHORTEST, LONGEST = 2, 4


def term_counts(stories: DataFrame) -> DataFrame:
    """(day, term, stories, longer): in how many stories each term occurs, and at most each longer one that contains it.

    A run of characters occurs in no more stories than any part of it, so the runs that are
    one character longer answer for all longer ones.
    """
    runs = [F.regexp_extract_all("digest", F.lit(f"(?=({CHARACTER}{{{n}}}))."), F.lit(1)) for n in range(SHORTEST, LONGEST + 2)]
    counts = stories.select("day", F.explode(F.array_distinct(F.concat(*runs))).alias("run")).groupBy("day", "run").agg(F.count(F.lit(1)).alias("n"))
    size = F.length("run")
    none = F.lit(0).cast("long")
    row = lambda term, stories, longer: F.struct(term.alias("term"), stories.alias("stories"), longer.alias("longer"))
    itself = F.when(size <= LONGEST, row(F.col("run"), F.col("n"), none))
    parts = [F.when(size > SHORTEST, row(F.substr("run", F.lit(first), size - 1), none, F.col("n"))) for first in (1, 2)]
    rows = counts.select("day", F.inline(F.array_compact(F.array(itself, *parts))))
    return rows.groupBy("day", "term").agg(F.max("stories").alias("stories"), F.max("longer").alias("longer"))


def new_keyword_candidates(stories: DataFrame, keywords: list[str], n: int = 20) -> DataFrame:
    """Per day the n terms whose share of the stories rose most against the seven days before.

    stories has day and digest. Terms that contain a keyword are caught already. A term is a
    mere fragment if a longer one that contains it occurs in at least 90 % as many stories.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    week = lambda *keys: Window.partitionBy(*keys).orderBy("number").rangeBetween(-7, -1)
    before = lambda column, *keys: F.coalesce(F.sum(column).over(week(*keys)), F.lit(0))
    # One row a day.
    totals = stories.groupBy("day").agg(F.count(F.lit(1)).alias("total")).withColumn("number", number)
    totals = totals.withColumn("previous_total", before("total", F.lit(0))).where("previous_total > 0").drop("number")
    terms = term_counts(stories).withColumn("number", number).withColumn("previous", before("stories", "term")).drop("number")
    caught = F.exists(F.array(*[F.lit(k) for k in keywords]).cast("array<string>"), lambda k: F.contains(F.col("term"), k))
    # Within a day both totals are fixed, so whole numbers put the rises in their exact order.
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    terms = terms.where((F.col("longer") * 10 < F.col("stories") * 9) & ~caught).join(F.broadcast(totals), "day")
    terms = terms.withColumn("exact", whole("stories") * whole("previous_total") - whole("previous") * whole("total")).where("exact > 0")
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("exact"), "term"))
    rise = F.col("stories") / F.col("total") - F.col("previous") / F.col("previous_total")
    return terms.withColumn("position", place).where(F.col("position") <= n).select(
        "day", "position", "term", "stories", "total", "previous", "previous_total", rise.alias("rise")
    )
