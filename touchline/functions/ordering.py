"""Dense 1-based positions of a sorted frame, computed without one big task.

A window ``row_number()`` with no partition moves every row into a single
task. Here the rows are sorted by Spark's distributed sort (range
partitions on sampled key boundaries), the sorted result is checkpointed to
the shared checkpoint folder so that its partitions are fixed even if an
executor is lost, and each row's position is its index inside its
partition plus the row counts of the partitions before it. Only one row per
partition travels to compute those offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import work_root


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  total: str | None = None, kind: str = "int") -> DataFrame:
    """``df`` with a 1-based ``name`` column in the order of ``order``.

    ``order`` should be a total order (ties broken by a key); rows that tie
    entirely get consecutive positions in some order. With ``total`` set,
    also adds that column holding the row count. ``kind`` is the type of the
    position; frames of over two billion rows need ``bigint``.
    """
    work_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    # The id is (partition index << 33) + row index within the partition.
    tagged = ordered.withColumn("_row_id", F.monotonically_increasing_id()) \
        .withColumn("_part", F.spark_partition_id())
    local = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = ordered.groupBy(F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    # One row per partition: the broadcast is bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(name, (F.col("_offset") + local + 1).cast(kind))
    if total:
        out = out.withColumn(total, F.col("_total").cast("bigint"))
    return out.drop("_row_id", "_part", "_offset", "_total")
