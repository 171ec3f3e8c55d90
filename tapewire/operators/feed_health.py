"""Feed health: late payloads, quarantines and daily health counts.

A payload is late when it was fetched more than a given lateness before
the latest fetch of any payload that arrived before it (smaller seq).
That needs the running maximum of fetched_ts in seq order, computed here
as a two-level scan: seq is cut into contiguous blocks, each block's
maximum is taken with a partial aggregation, the (few) block maxima are
scanned in order, and a window partitioned by block finishes the job.
No step moves the payload table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LATENESS_SECONDS = 25 * 3600
# Target number of payloads per seq block of the running-maximum scan.
ROWS_PER_BLOCK = 200_000


def block_width_of(payloads: DataFrame) -> int:
    """Seq width of blocks holding about ROWS_PER_BLOCK rows each on average."""
    return _block_width(payloads)


def _block_width(payloads: DataFrame) -> int:
    """Width in seq of a block so that blocks hold about ROWS_PER_BLOCK payloads on average."""
    r = payloads.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if r is None or r["n"] == 0:
        return 1
    span = int(r["hi"]) - int(r["lo"]) + 1
    blocks = max(1, int(r["n"]) // ROWS_PER_BLOCK)
    return max(1, -(-span // blocks))


def prior_max_fetched(payloads: DataFrame, width: int | None = None) -> DataFrame:
    """Payloads (one row per seq) plus ``prior_max``: the greatest fetched_ts of any smaller seq."""
    if width is None:
        width = _block_width(payloads)
    b = payloads.withColumn("_blk", F.floor(F.col("seq") / F.lit(width)).cast("long"))
    block_max = b.groupBy("_blk").agg(F.max("fetched_ts").alias("_bmax"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = block_max.select("_blk", F.max("_bmax").over(before).alias("_before_blk"))
    inside = Window.partitionBy("_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (
        b.withColumn("_within", F.max("fetched_ts").over(inside))
        .join(block_prefix, "_blk")
        .withColumn("prior_max", F.greatest("_within", "_before_blk"))
        .drop("_blk", "_within", "_before_blk")
    )


def flag_late(payloads: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS, width: int | None = None) -> DataFrame:
    """Payloads plus boolean ``late``."""
    return prior_max_fetched(payloads, width).withColumn(
        "late",
        F.coalesce(
            F.unix_micros("fetched_ts") + F.lit(lateness_seconds * 1_000_000) < F.unix_micros("prior_max"),
            F.lit(False),
        ),
    )
