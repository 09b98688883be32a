"""Sharding by proportional stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source; a row's
fractional rank says how far through its source it lies. Sorted by that,
every stretch of rows holds each source in its share of the corpus, so equal
cuts give shards that all match the mixture.

Only ids, sources and sizes are sorted, never texts. Ranks come from two
distributed sorts; no source, however large, is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.ordering import with_position


def assign_shards(rows: DataFrame, shards: int, id_col: str = "doc_id", source_col: str = "source",
                  seed: int = 17, carry: dict[str, Column] | None = None) -> DataFrame:
    """Id, the ``carry`` columns, ``shard`` from 0 and ``slot``, the gapless place in the shard.

    Shard sizes differ by one row at most. A null source is a source of its
    own; repeated rows get slots of their own; an empty table gives no rows.
    """
    carried = carry or {}
    narrow = rows.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
                         F.xxhash64(F.lit(seed), F.col(id_col)).alias("_draw"),
                         F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in carried.items()]).alias("_carry"))
    ranked = with_position(narrow, [F.col("_source"), F.col("_draw"), F.col("_id")], "_place", kind="bigint")
    sources = ranked.groupBy("_source").agg(F.min("_place").alias("_from"), F.count(F.lit(1)).alias("_size")) \
        .withColumnRenamed("_source", "_of")
    part = (F.col("_place") - F.col("_from") + 0.5) / F.col("_size")
    mixed = ranked.join(sources, F.col("_source").eqNullSafe(F.col("_of"))) \
        .select("_id", "_draw", "_carry", part.alias("_through"))
    placed = with_position(mixed, [F.col("_through"), F.col("_draw"), F.col("_id")], "_place", "_rows", kind="bigint")
    # Shard s starts at the first place that is s / shards of the way through.
    return placed.withColumn("_place", F.col("_place") - 1) \
        .withColumn("_shard", F.expr(f"_place * {shards} div _rows")) \
        .withColumn("_first", F.expr(f"(_shard * _rows + {shards - 1}) div {shards}")) \
        .select(F.col("_id").alias(id_col), *[F.col("_carry")[n].alias(n) for n in carried],
                F.col("_shard").cast("int").alias("shard"), (F.col("_place") - F.col("_first")).alias("slot"))


def write_shards(rows: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write whole rows as one folder per shard, each sorted by slot. ``id_col`` must be unique."""
    rows.join(assigned.select(id_col, "shard", "slot"), id_col) \
        .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)
