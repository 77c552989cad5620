"""Exact position of each row within its group, without sending a hot group to one task.

``row_number()`` over ``Window.partitionBy(group)`` sorts a whole group inside one task, so
a group holding a third of the table stalls one executor. Here the table is range-partitioned
on (group, order) instead, so a hot group spans many partitions; each partition numbers its
rows locally, and a small per-(partition, group) count table supplies the offsets of earlier
partitions. The result is checkpointed so the positions stay fixed if a task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def group_positions(df: DataFrame, by: str, order: str, partitions: int | None = None, out: str = "position") -> DataFrame:
    """Adds ``out``: 1-based position of the row within its ``by`` group in ``order``.

    ``order`` must be unique within a group (for example a path).
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, F.col(by), F.col(order)).sortWithinPartitions(by, order)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part", by).agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select("_part", by, "_first", "_offset")
    n_offsets = offsets.count()
    side = F.broadcast(offsets) if n_offsets <= BROADCAST_ROWS else offsets
    joined = tagged.join(side, on=["_part", by], how="inner")
    return joined.withColumn(out, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("long")).drop(
        "_part", "_seq", "_first", "_offset"
    )
