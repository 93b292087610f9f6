"""Exact equi-depth bucket boundaries for a column of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from rxmart.storage.scratch import ScratchFolder


def sample_every_nth(df: DataFrame, step: int) -> list:
    """Return the distinct values at every `step`-th row of a sorted column, from the smallest.

    Values are range-partitioned, sorted and checkpointed so that executor loss cannot change
    their row ids. One offset per partition is then enough to convert the ids to global ranks.
    """
    sorted_df = (
        df.toDF("value").repartitionByRange("value").sortWithinPartitions("value")
    )
    id_columns = {"slab": spark_partition_id(), "tick": monotonically_increasing_id()}
    with ScratchFolder(df.sparkSession, "quantiles") as scratch:
        indexed = scratch.save(sorted_df.withColumns(id_columns))
        preceding_count = F.sum(count("*")).over(Window.orderBy("slab")) - count("*")
        offsets = indexed.groupBy("slab").agg(
            (preceding_count - F.min("tick")).alias("shift")
        )
        rank = col("tick") + col("shift")
        sampled = indexed.join(broadcast(offsets), "slab").filter(rank % step == 0)
        return sorted({value for (value,) in sampled.select("value").collect()})
