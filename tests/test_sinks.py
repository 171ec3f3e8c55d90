import datetime
import os

from tapewire.sinks.storage import append_partitioned, overwrite_partitions

D1, D2, D3 = (datetime.date(2024, 1, d) for d in (1, 2, 3))


def _rows(spark, rows):
    return spark.createDataFrame(rows, "day date, code string, v long")


def test_append_and_partition_replace(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    append_partitioned(_rows(spark, [(D1, "000001", 1), (D2, "600001", 2)]), path)
    append_partitioned(_rows(spark, [(D2, "600002", 3)]), path)
    append_partitioned(_rows(spark, []), path)

    def read():
        return sorted(tuple(r) for r in spark.read.schema("code string, v long, day date").parquet(path).collect())

    assert read() == [("000001", 1, D1), ("600001", 2, D2), ("600002", 3, D2)]
    overwrite_partitions(_rows(spark, [(D2, "600003", 4), (D3, "300001", 5)]), path)
    assert read() == [("000001", 1, D1), ("300001", 5, D3), ("600003", 4, D2)]
    overwrite_partitions(_rows(spark, [(D2, "600003", 4), (D3, "300001", 5)]), path)
    assert read() == [("000001", 1, D1), ("300001", 5, D3), ("600003", 4, D2)]

