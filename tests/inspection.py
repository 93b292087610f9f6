"""Helpers for inspecting a query's physical plan and scan metrics."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# Disable automatic broadcast joins and AQE so that small tables are planned like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the plan's final stage."""
    return [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]


def count_scanned_rows(df: DataFrame, table_name: str) -> int:
    """Run a query not yet executed and count the rows read from a table after data skipping."""
    df.collect()
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.getClass().getSimpleName() == "FileSourceScanExec"
        and f"/{table_name}/" in node.relation().location().rootPaths().toString()
    )


def _walk_plan(node) -> Iterator:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _walk_plan(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _walk_plan(node.plan())
    else:
        yield node
        for i in range(node.children().size()):
            yield from _walk_plan(node.children().apply(i))
