"""Distributed global ordering: exact ranks without a single-partition window.

``Window.orderBy`` without ``partitionBy`` pulls every row into one task.
These helpers give the same 1..n numbering while the work stays spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsignal.session import cut_lineage

HASH_BUCKET_BITS = 16


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row in a total ``order`` (ties must be broken by the caller).

    A range-partitioned sort spreads the rows over tasks (hot values are split
    by the tie-breaking keys); the sorted result is checkpointed so partition
    contents are fixed, then each row's number is its partition's offset plus
    its position inside the partition.
    """
    spark = df.sparkSession
    ordered = cut_lineage(df.orderBy(*order))
    local = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a small, bounded table.
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    del spark
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + F.col("_local") + 1)
        .drop("_pid", "_local", "_off")
    )


def rank_by_hash(df: DataFrame, key: str, seed: int, group: str | None = None, name: str = "hash_rank") -> DataFrame:
    """Exact 1-based rank of rows by a seeded hash of ``key`` (ties by key), optionally per group.

    The hash is uniform, so rows are split into 2^16 hash-prefix buckets of
    near-equal size; bucket sizes give each bucket's offset (a small table),
    and rows are numbered inside their bucket in parallel.  The rank depends
    only on the key values and the seed, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned("_h", 64 - HASH_BUCKET_BITS))
    gcols = [group] if group else []
    sizes = keyed.groupBy(*gcols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*gcols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*gcols, "_b", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy(*gcols, "_b").orderBy("_h", key)
    return (
        keyed.join(F.broadcast(offsets), [*gcols, "_b"])
        .withColumn(name, F.col("_off") + F.row_number().over(w_in))
        .drop("_h", "_b", "_off")
    )


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` numbered 1..k (k is a small, fixed bound)."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
