"""Training shards that all hold the corpus's mixture of sources, in an order shuffled by a seed.

Rows are shuffled within their source and stand at even distances on a line from 0 to 1:
row k of a source's n at (k + 1/2) / n. Read along that line, every stretch holds each
source in proportion, so the line is cut into shards of equal length.

No source is numbered in one task. Rows are dealt into bins small enough for a task, by
their shuffled place within the source and then by their place on the line. The rows of
earlier bins are counted, and only the rest is numbered within the bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewire.llm.tables import stored, table

SHARDS = 40
SEED = 20
BIN_ROWS = 10_000
#: What a document takes besides its text, in bytes.
OVERHEAD_BYTES = 16


def _numbered(rows: DataFrame, group: str, bin_of: Column, order: list, number: str, count: str) -> DataFrame:
    """rows with their number from 0 within the group, in the order of their bins and then of order, and the group's count."""
    binned = rows.withColumn("bin", bin_of)
    of_group = Window.partitionBy(group)
    sizes = binned.groupBy(group, "bin").agg(F.count("*").alias("size"))
    before = F.sum("size").over(of_group.orderBy("bin")) - F.col("size")
    sizes = sizes.select(group, "bin", before.alias("before"), F.sum("size").over(of_group).alias(count))
    in_bin = F.row_number().over(Window.partitionBy(group, "bin").orderBy(*order)) - 1
    joined = binned.withColumn("in_bin", in_bin).join(sizes, [group, "bin"])
    return joined.withColumn(number, F.col("before") + F.col("in_bin")).drop("bin", "before", "in_bin")


def interleaved(documents: DataFrame, shards: int = SHARDS, seed: int = SEED, bin_rows: int = BIN_ROWS) -> DataFrame:
    """documents with shard (int, from 0) and slot, the place within the shard (long, from 0, without gaps).

    Shards differ by one row at most, and each holds every source in its share of the corpus.
    The same rows and seed give the same shards, however the table is partitioned. Rows
    without a source form a source of their own; rows without a doc_id, or with one that
    others have too, are placed like any others. Columns named shard or slot are replaced.
    """
    own = [f for f in documents.schema if f.name not in ("shard", "slot")]
    # Spark hashes no maps; only rows that are equal in all else then have no order of their own.
    hashed = [f"row.{f.name}" for f in own if "map<" not in f.dataType.simpleString()]
    # The columns travel in one struct, so that their names can't clash with those used here.
    rows = documents.select(F.struct(*[F.col(f"`{f.name}`") for f in own]).alias("row"))
    rows = rows.select(
        "row",
        F.coalesce(F.concat(F.lit("="), F.col("row.source").cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), "row.doc_id").alias("shuffled"),
        F.xxhash64(*hashed).alias("tie"),
    )
    total = documents.count()
    bins = total // bin_rows + 1
    leading_bits = F.shiftright("shuffled", 32) + F.lit(1 << 31)
    ranked = _numbered(rows, "stratum", F.shiftright(leading_bits * bins, 32), ["shuffled", "tie"], "rank", "of")
    line = stored(ranked.select("row", "stratum", ((2 * F.col("rank") + 1) / (2 * F.col("of"))).alias("at"), F.lit(0).alias("line")), "line")
    placed = _numbered(line, "line", F.floor(F.col("at") * bins), ["at", "stratum"], "place", "all")
    cut = placed.withColumn("shard", F.expr(f"place * {shards} div all"))
    return cut.select("row.*", F.col("shard").cast("int").alias("shard"), F.expr(f"place - (shard * all + {shards - 1}) div {shards}").alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write documents to path/shard=N; a shard's files, in the order of their names, hold its rows by slot."""
    placed = interleaved(documents, shards, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, checksum and place in the shards."""
    text = F.coalesce("text", F.lit(""))
    measured = table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleaved(measured).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
