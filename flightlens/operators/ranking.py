"""Ordered paging within groups without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page_positions(requests: DataFrame, start: str, size: int) -> DataFrame:
    """One row per requested position: ``start + 1`` to ``start + size``."""
    return requests.withColumn(
        "position", F.explode(F.sequence(F.col(start) + 1, F.col(start) + size)))


def global_positions(df: DataFrame, order: list[Column], position: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n by ``order`` without moving them into one task.

    Rows are shuffled once, by ranges, and sorted where they land, so their ids grow
    in order within each task; the first id and the number of rows of each task (one
    row per task) give the offsets. The sorted rows are checkpointed, so ids and
    offsets come from the same materialised partitioning.
    """
    from flightlens.session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_id", F.monotonically_increasing_id())
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(position, F.col("_offset") + F.col("_id"))
            .drop("_part", "_id", "_offset"))


def grouped_positions(df: DataFrame, group: list[str], order: list[Column], position: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Number the rows of each group 1..n by ``order``, for pages at any depth.

    One range-partitioned sort on (group, order) spreads even a group holding
    a third of all rows over many tasks. Within a task, rows get increasing
    ids in sorted order; the first id and the row count of each (task, group)
    pair, a table of at most tasks-plus-groups rows, give every group's offset
    in each task. The sorted rows are checkpointed, so ids and offsets come
    from the same materialisation even if an executor is lost.
    """
    from flightlens.session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc() for g in group] + order
    numbered = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("_id", F.monotonically_increasing_id())
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    firsts = numbered.groupBy("_part", *group).agg(F.min("_id").alias("_first"),
                                                   F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (numbered.join(offsets, ["_part", *group])
            .withColumn(position, F.col("_offset") + F.col("_id") - F.col("_first") + 1)
            .drop("_id", "_part", "_first", "_offset"))
