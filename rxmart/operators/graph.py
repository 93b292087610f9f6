"""Graph operators whose iteration count is logarithmic in graph size rather than linear in depth.

Each iteration is checkpointed to the shared scratch folder to truncate lineage and survive
executor loss. Joins are salted to spread the edges of high-degree nodes across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rxmart.operators.lookups import skew_join
from rxmart.storage.scratch import ScratchFolder

_POINTER_JUMPS = 3


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return the `component` of each `node`, given undirected edges as two columns of long ids.

    Each component is identified by one of its nodes. Nodes with no edge to another are omitted.
    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    node with the lowest hash among itself and its neighbours, until no edges remain. The graph
    never grows, and shrinks by a constant fraction per iteration in expectation.
    """
    edges = scratch.save(_simplify_edges(edges))
    contractions: list[DataFrame] = []
    while not edges.isEmpty():
        parents = scratch.save(
            _jump_pointers(scratch.save(_choose_parents(edges, seed=len(contractions))))
        )
        contractions.append(parents)
        joined = skew_join(edges, parents.toDF("a", "x"), parents.toDF("b", "y"))
        edges = scratch.save(_simplify_edges(joined.select("x", "y")))

    components = (contractions.pop() if contractions else edges).toDF(
        "node", "component"
    )
    for parents in reversed(contractions):
        joined = skew_join(parents, components.toDF("leader", "component"), how="left")
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    normalized = edges.select(
        least(*edges.columns).alias("a"), greatest(*edges.columns).alias("b")
    )
    return normalized.filter(col("a") != col("b")).distinct()


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str):
        return xxhash64(lit(seed), node)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("leader")
    )


def _jump_pointers(parents: DataFrame) -> DataFrame:
    """Point each node at a more distant ancestor, so that long paths contract much faster."""
    ancestors = parents
    for _ in range(_POINTER_JUMPS):
        joined = skew_join(parents, ancestors.toDF("leader", "onward"))
        ancestors = joined.select("node", col("onward").alias("leader"))
    return ancestors


def resolve_chains(pointers: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Resolve each `node` to the `end` of its chain, given unique nodes and their targets.

    A chain ends after `hops` steps at a value that has no pointer or points to itself. `end` and
    `hops` are null for nodes that lead into a cycle. Each iteration doubles the distance covered,
    so once an iteration resolves no new nodes, all remaining nodes must lead into cycles.
    """
    node, target = col("node"), col("target")
    paths = pointers.toDF("node", "target").withColumns(
        {"hops": (node != target).cast("long"), "ended": node == target}
    )
    unresolved_count = None
    while True:
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_ended")
        paths = scratch.save(
            skew_join(paths, next_paths, how="left").select(
                "node",
                coalesce("next_target", "target").alias("target"),
                (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
                coalesce("next_ended", lit(True)).alias("ended"),
            )
        )
        previous_count = unresolved_count
        unresolved_count = paths.filter(~col("ended")).count()
        if unresolved_count in (0, previous_count):
            break
    is_resolved = col("ended")
    return paths.select(
        node,
        when(is_resolved, target).alias("end"),
        when(is_resolved, col("hops")).alias("hops"),
    )
