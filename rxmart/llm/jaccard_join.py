"""Exact Jaccard similarity self-join on word shingles, returning clusters of linked documents.

Pairs are never materialized. The input is deduplicated before comparison, and hot keys are split:

1. Identical texts are deduplicated and converted to globally ordered sets (`shingle_sets`).
2. Sets that differ only in shingles found in no other set, such as a template filled with unique
   values, share a *shape* and are deduplicated too.
3. Shapes whose prefixes share a bucket (`home`) are grouped into `tiles` of bounded size, each
   joined using a trie (`set_trie`). A pair is counted only in the bucket of its first shared run.
4. Each tile emits the link count and local cluster root of each shape. Roots that share a shape
   are then merged across tiles.

Clustering alone is linear in the size of a near-duplicate group, because the members of a bucket's
largest cluster are not compared pairwise; other shapes are still compared with the whole bucket.
Counting links is quadratic in the number of distinct shapes in a group.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    isnull,
    lit,
    octet_length,
    row_number,
    size,
    struct,
    when,
)

from rxmart.llm.batches import map_groups, run_starts, unnest
from rxmart.llm.columns import digest, unique_column_name, whole_text, with_fields
from rxmart.llm.set_trie import SetTrie, WeightedSets
from rxmart.llm.shingle_sets import build_ordered_sets
from rxmart.llm.shuffles import lookup, split_by_bloom_filter, total, workspace
from rxmart.llm.tiles import (
    build_all_pairs_tiles,
    build_remaining_tiles,
    build_sample_tiles,
)
from rxmart.operators.graph import connected_components
from rxmart.operators.lookups import get_shuffle_partitions
from rxmart.storage.scratch import ScratchFolder, materialize

_TILE_KEY = ("at", "low", "high")


def jaccard_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    part_shapes: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Add `n_shingles`, `n_links` and `component_id`, the smallest id in the connected component.

    Each document is represented by its distinct shingles of `width` words, split on ASCII
    whitespace with A-Z lowercased; a shorter text yields one shingle. Two rows are linked if their
    Jaccard similarity is at least `threshold`. Shingles are compared by 64-bit hash. `part_shapes`
    limits the work per task and does not affect the result. With `count_links=False`, `n_links`
    is omitted and the same clusters are computed much faster for large near-duplicate groups.

    A null or wordless text has no links and uses its own id as its component id. Duplicate rows
    link to each other. Rows with a null id are included, but a component id is null only if the
    component has no other id. Long texts are not truncated, empty input gives empty output, and
    existing columns with the same names are overwritten.
    """
    cluster_col = unique_column_name(docs, "class")
    clusters = _cluster_texts(docs, width, threshold, part_shapes, count_links)
    joined = lookup(
        docs, digest(whole_text()), clusters, cluster_col, spread=col("doc_id")
    )
    cluster = col(cluster_col)
    component = when(cluster.size > 0, cluster.leader.id).otherwise(col("doc_id"))
    result = struct(
        cluster.size.alias("n_shingles"),
        component.alias("component_id"),
        *([cluster.n_links.alias("n_links")] if count_links else []),
    )
    return with_fields(joined, result).drop(cluster_col)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, part_shapes: int = 1024
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_classes` cluster, unchanged.

    Ties on id are broken by the smallest text digest, and rows with the same id and text are
    deduplicated. Wordless texts are not considered duplicates of each other.

    Only rows that a Bloom filter flags as possible duplicates are shuffled.
    """
    clusters = _cluster_texts(docs, width, threshold, part_shapes, count_links=False)
    key = unique_column_name(docs, "key")
    is_leader = col("key") == col("leader.key")
    duplicate_keys = clusters.filter(~is_leader | (col("n_rows") > 1)).select(
        col("key").alias(key)
    )
    candidates, unique_docs = split_by_bloom_filter(
        docs.withColumn(key, digest(whole_text())), duplicate_keys, key
    )
    return unique_docs.unionByName(
        _leading_rows(candidates, key, clusters.filter(is_leader))
    ).drop(key)


def _leading_rows(docs: DataFrame, key: str, leaders: DataFrame) -> DataFrame:
    """Return one row per cluster leader, and one per id with a wordless text."""
    # Including the id in the join key spreads a large duplicate group across all partitions.
    name_col, rank_col, is_leader_col = (
        unique_column_name(docs, base) for base in ("name", "rank", "leads")
    )
    leader_flags = leaders.select(
        col("leader").alias(name_col), lit(True).alias(is_leader_col)
    )
    return (
        docs.withColumn(name_col, _name(col("doc_id"), col(key)))
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(name_col).orderBy("doc_id"))
        )
        .filter(col(rank_col) == 1)
        .join(leader_flags, name_col, "left")
        .filter(col(is_leader_col) | ~whole_text().rlike(r"[^\x20\x09-\x0D]"))
        .drop(name_col, rank_col, is_leader_col)
    )


def _name(doc_id: Column, key: Column) -> Column:
    """Build a text identifier, unique despite null or duplicate ids, sorting by id, nulls last."""
    return struct(isnull(doc_id).alias("no_id"), doc_id.alias("id"), key.alias("key"))


def _cluster_texts(
    docs: DataFrame, width: int, threshold: float, part_shapes: int, count_links: bool
) -> DataFrame:
    """Return `key`, `n_rows`, `size`, cluster `leader` and optional `n_links` per distinct text."""
    if width < 1 or part_shapes < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width and part_shapes must be positive, and threshold in (0, 1]"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    keyed = docs.select(
        "doc_id", digest(whole_text()).alias("key"), whole_text().alias("text")
    )
    with workspace(docs.sparkSession, "jaccard") as scratch:
        texts = scratch.save(
            keyed.groupBy("key").agg(
                _name(F.min("doc_id"), col("key")).alias("name"),
                count("*").alias("n_rows"),
                F.max(octet_length("text")).alias("bytes"),
            )
        )
        sets = build_ordered_sets(
            keyed.drop("doc_id"), total(texts, "bytes"), width, ratio
        )
        shape_hash = digest(concat_ws(",", "size", col("run").cast("array<string>")))
        shape = when(size("run") > 0, shape_hash).otherwise(col("key"))
        sets = scratch.save(sets.join(texts, "key").withColumn("shape", shape))
        shapes = scratch.save(_build_shapes(sets, ratio))
        cluster_fn = (
            _cluster_with_link_counts if count_links else _cluster_in_two_passes
        )
        clusters = cluster_fn(shapes, ratio, part_shapes, scratch)

        matched = col("found")
        same_shape_links = (
            when(matched.twins_link, matched.n_docs).otherwise(col("n_rows")) - 1
        )
        n_links = when(
            col("size") > 0, same_shape_links + coalesce(matched.n_links, lit(0))
        )
        result = lookup(
            sets, col("shape"), clusters, "found", spread=col("key")
        ).select(
            "key",
            "n_rows",
            "size",
            coalesce(matched.leader, "name").alias("leader"),
            *([coalesce(n_links, lit(0)).alias("n_links")] if count_links else []),
        )
        return materialize(result, "jaccard-classes")


def _build_shapes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per candidate shape. `twins_link` is true if its texts link to each other."""
    intersection_size = aggregate("weight", lit(0).cast("long"), lambda acc, x: acc + x)
    union_size = 2 * col("size") - intersection_size
    return (
        sets.filter(size("run") > 0)
        .groupBy("shape")
        .agg(
            F.min("name").alias("name"),
            count("*").alias("n_rows"),
            F.sum("n_rows").alias("n_docs"),
            *(
                first(column).alias(column)
                for column in ("size", "frequency", "run", "weight", "home")
            ),
        )
        .withColumn(
            "twins_link",
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator,
        )
    )


def _cluster_with_link_counts(
    shapes: DataFrame, threshold: Fraction, part_shapes: int, scratch: ScratchFolder
) -> DataFrame:
    return _cluster_tiles(
        build_all_pairs_tiles(shapes, part_shapes, scratch), shapes, threshold, scratch
    )


def _cluster_in_two_passes(
    shapes: DataFrame, threshold: Fraction, part_shapes: int, scratch: ScratchFolder
) -> DataFrame:
    """Compute exact clusters: start from sampled links, then merge on all cross-cluster links."""
    clusters = _cluster_tiles(
        build_sample_tiles(shapes, part_shapes, scratch), shapes, threshold, scratch
    )
    relabelled = shapes.drop("name").join(
        clusters.select("shape", _cluster_id().alias("name")), "shape"
    )
    tiles = build_remaining_tiles(relabelled, part_shapes, scratch)
    if tiles is None:
        return clusters
    return _merge_clusters(
        clusters, _joined(tiles, threshold).select("name", "root"), scratch
    )


def _cluster_tiles(
    tiles: DataFrame, shapes: DataFrame, threshold: Fraction, scratch: ScratchFolder
) -> DataFrame:
    """Return each shape's cluster `leader` and `n_links` to other shapes' documents in the tiles.

    The leader is null if the shape's texts link neither to each other nor to any other text.
    """
    linked = scratch.save(
        _joined(tiles, threshold)
        .groupBy("name")
        .agg(F.sum("n_links").alias("n_links"), collect_set("root").alias("roots"))
        .withColumn("leader", array_min("roots"))
    )
    linked = _merge_clusters(
        linked.drop("roots"), linked.select("leader", explode("roots")), scratch
    )
    leader = coalesce("leader", when(col("twins_link"), col("name")))
    return scratch.save(
        shapes.join(linked, "name", "left").select(
            "shape",
            "name",
            "n_rows",
            "n_docs",
            "twins_link",
            "n_links",
            leader.alias("leader"),
        )
    )


def _cluster_id() -> Column:
    return coalesce("leader", "name")


def _merge_clusters(
    members: DataFrame, edges: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Set each member's `leader` to the smallest cluster id reachable through `edges`."""
    nodes = scratch.save(connected_components(edges, scratch))
    if nodes.isEmpty():
        return members
    row_count = count("*").alias("n_rows")
    components = scratch.save(
        nodes.groupBy("component").agg(row_count, F.min("node").alias("least"))
    )
    labelled_nodes = lookup(
        nodes, col("component"), components, "union", spread=col("node")
    )
    cluster_sizes = members.groupBy(_cluster_id().alias("node")).agg(row_count)
    leader_mapping = scratch.save(
        cluster_sizes.join(labelled_nodes.select("node", "union.least"), "node", "left")
    )
    remapped = lookup(
        members, _cluster_id(), leader_mapping, "move", spread=col("name")
    )
    return scratch.save(
        remapped.withColumn("leader", coalesce("move.least", "leader")).drop("move")
    )


def _joined(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    name_type = tiles.schema["name"].dataType.simpleString()
    schema = f"name {name_type}, root {name_type}, n_links long"
    # Tiles are small but CPU-intensive, so Spark must not coalesce these partitions.
    tiles = tiles.repartition(get_shuffle_partitions(tiles), *_TILE_KEY)
    return map_groups(tiles.groupBy(*_TILE_KEY), _join_tile, schema, threshold)


def _join_tile(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return each linked shape's link count and root, the smallest `name` in its local cluster."""
    tile = tile.sort_by(
        [(pc.field("name", field), "ascending") for field in ("id", "key")]
    )
    part = tile["part"].to_numpy()
    n_docs = tile["n_docs"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    trie = SetTrie(_build_weighted_sets(tile), np.flatnonzero(part == low))

    n_links = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for probe, matches in trie.join(np.flatnonzero(part == high), threshold):
        if low == high:
            matches = matches[matches < probe]
        n_links[probe] += n_docs[matches].sum()
        n_links[matches] += n_docs[probe]
        if (root[matches] != root[probe]).any():
            roots_to_merge = np.append(root[matches], root[probe])
            root[np.isin(root, roots_to_merge)] = roots_to_merge.min()
    result = pa.table(
        {"name": tile["name"], "root": tile["name"].take(root), "n_links": n_links}
    )
    return result.filter(n_links > 0)


def _build_weighted_sets(tile: pa.Table) -> WeightedSets:
    """Encode a tile's runs as zero-based token ids, preserving their global order."""
    exploded = unnest(tile, ["frequency", "run", "weight"])
    by_run = exploded.groupby(["frequency", "run"])
    runs = by_run.weight.first().reset_index()
    return WeightedSets(
        tokens=np.split(
            by_run.ngroup().to_numpy(), run_starts(exploded.row.to_numpy())[1:]
        ),
        sizes=tile["size"].to_numpy(),
        weights=runs.weight.to_numpy(),
        opens=np.isin(runs.run, pc.list_flatten(tile["opening"])),
    )
