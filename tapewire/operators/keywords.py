"""The ordered keyword list and first-match tagging.

The keyword list is a configuration file whose lines, in order, are the
keywords; earlier lines win when a text holds several.  It is shipped to
executors inside the tagging expression, so tagging never shuffles the
tagged data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewire.functions.text import ustrip


def stripped_keyword_lines(keyword_lines: DataFrame) -> DataFrame:
    """(line_no, keyword): each line stripped of Unicode white space; blank lines dropped."""
    return (
        keyword_lines.select("line_no", ustrip(F.col("line")).alias("keyword"))
        .where(F.col("keyword").isNotNull() & (F.length("keyword") > 0))
    )


def load_keywords(keyword_lines: DataFrame) -> list[str]:
    """The keywords in priority order."""
    return [r["keyword"] for r in stripped_keyword_lines(keyword_lines).orderBy("line_no").collect()]


def keyword_table(keyword_lines: DataFrame) -> DataFrame:
    """(priority, keyword) with priority 1 for the first keyword."""
    place = F.row_number().over(Window.orderBy("line_no"))
    return stripped_keyword_lines(keyword_lines).select(place.alias("priority"), "keyword")


def first_keyword(text: Column, keywords: list[str]) -> Column:
    """The first keyword, in list order, that is a case-sensitive literal substring of ``text``."""
    listed = F.array(*[F.lit(k) for k in keywords]).cast("array<string>")
    return F.try_element_at(F.filter(listed, lambda k: F.contains(text, k)), F.lit(1))
