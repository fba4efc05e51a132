"""Global row numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.  Here the
rows are range-partitioned by the sort order and sorted within partitions; each row's
rank is its position inside its partition plus the row count of all earlier partitions.
Only the per-partition counts (one row per partition) are combined in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index above the lower 33 bits.
_PARTITION_SHIFT = 33


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (break ties with key columns) for ranks to be
    reproducible.  The sorted rows are checkpointed to the cluster's checkpoint folder, so
    the counting pass and the numbering pass see the same partitions.
    """
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("__part", F.spark_partition_id())
                 .withColumn("__mono", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0))
                            .alias("__offset"))
    # One row per partition: a size bound that does not grow with the data.
    ranked = ordered.join(F.broadcast(offsets), "__part")
    position = F.col("__mono") - F.shiftleft(F.col("__part").cast("long"), _PARTITION_SHIFT)
    return (ranked.withColumn(name, (F.col("__offset") + position + 1).cast("long"))
                  .drop("__part", "__mono", "__offset"))
