"""Near-duplicate detection using similarity sketches, LSH banding, exact verification and connected components.

Documents with identical shingle sets are first collapsed into one node. Buckets with the same minimum node, their
*hub*, are merged into one neighbourhood, where every edge is verified against the full sets. The result is the same
as comparing all candidates, without enumerating pairs or capping candidates, and a task handles only one *tile*
(a bounded group of sets) at a time:

1. Split each neighbourhood into slightly overlapping tiles. Nearly all neighbourhoods are resolved in a single tile.
   A large cluster of near duplicates spans many tiles and is connected through the overlaps in linear time.
2. In large neighbourhoods, prune nodes that share too few shingles with other components to form an edge, such as
   those that only have one passage in common.
3. Compare the remaining nodes outside each neighbourhood's largest component with all other members, tile by tile.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import apply_text_udf
from rollcall.llm.corpus import (
    DOCUMENT_KEY,
    with_result_columns,
    join_findings,
    document_key,
    earliest,
    is_first_occurrence,
)
from rollcall.llm.naming import with_ordered_ids
from rollcall.llm.similarity_sketch import SKETCH_TYPE, Banding, full_sets, sketch_texts
from rollcall.llm.verification import spanning_edges
from rollcall.operators.components import connected_components
from rollcall.operators.joins import lookup_join
from rollcall.storage.scratch import (
    materialize,
    materialize_compactly,
    materialize_result,
)

_SETS_PER_BLOCK = 512
_SHINGLES_PER_BLOCK = 2**19
_OVERLAP_ONE_IN = 8


def _distinct_sets(sketched: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, numbered in order of each set's ``first`` document."""
    by_digest = sketched.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    sets = by_digest.agg(earliest().alias("first"), F.first("buckets").alias("buckets"))
    return with_ordered_ids(sets, ["first"], "node")


def _assign_bucket_hubs(nodes: DataFrame) -> DataFrame:
    """Pair each node with the ``hub`` (minimum node) of every bucket it shares with another node."""
    members = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("hub"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        lookup_join(members, shared_buckets, "bucket")
        .select("hub", "node", "n_shingles")
        .distinct()
    )


def _candidate_shingles(
    members: DataFrame, nodes: DataFrame, docs: DataFrame, width: int
) -> DataFrame:
    """Compute full shingle sets for candidate nodes only. Sets for other documents are never materialized."""
    candidates = nodes.join(members.select("node"), "node", "left_semi")
    keys = candidates.select(
        "node", F.struct("first.doc_id", "first.text_hash").alias("document")
    )
    texts = docs.select(F.struct(*document_key()).alias("document"), "text")
    shingles = apply_text_udf(
        docs, partial(full_sets, width=width), "array<bigint>"
    ).alias("shingles")
    return (
        texts.join(keys.hint("shuffle_hash"), "document")
        .dropDuplicates(["node"])
        .select("node", shingles)
    )


def _block_count(num_sets: Column, num_shingles: Column) -> Column:
    """Return the number of blocks needed for ``num_sets`` sets containing ``num_shingles`` shingles in total."""
    return F.ceil(
        F.greatest(
            num_sets / _SETS_PER_BLOCK,
            F.least(num_shingles / _SHINGLES_PER_BLOCK, num_sets / 2),
        )
    )


def _verify_edges(tiles: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    def verify(tile: pa.Table) -> pa.Table:
        return spanning_edges(tile, percent)

    tile_shingles = tiles.join(shingles, "node").select(
        "hub", "tile", "component", "shingles"
    )
    return tile_shingles.groupBy("hub", "tile").applyInArrow(
        verify, "node bigint, parent bigint"
    )


def _overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash members into tiles that form a binary tree, replicating some members of each tile to its parent."""
    overlap_condition = f"block > 0 AND pmod(xxhash64(node), {_OVERLAP_ONE_IN}) = 0"
    block_members = members.selectExpr(
        "hub", "node", "node AS component", "pmod(xxhash64(hub, node), blocks) AS block"
    )
    return block_members.selectExpr(
        "*",
        f"explode(if({overlap_condition}, array(block, block div 2), array(block))) AS tile",
    )


def _filter_linkable_members(
    members: DataFrame, shingles: DataFrame, percent: int
) -> DataFrame:
    """Keep members that share enough shingles with all other components combined for an edge to be possible."""
    nodes = materialize_compactly(
        members.select("node", "component", "n_shingles").distinct(), like=members
    )
    node_shingles = shingles.join(nodes, "node").select(
        *nodes.columns, F.explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_counts = (
        lookup_join(
            node_shingles, shingle_flags.filter("is_shared"), "shingle", "left_semi"
        )
        .groupBy("node", "n_shingles")
        .count()
    )
    linkable = shared_counts.filter(f"100 * count >= {percent} * n_shingles")
    return materialize_compactly(
        members.join(linkable, "node", "left_semi"), like=members
    )


def _cross_component_tiles(members: DataFrame) -> DataFrame:
    """Tile each neighbourhood as a grid: hash all members to columns, and those outside the largest component to rows."""
    component_sizes = members.groupBy("hub", "component").agg(
        F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles")
    )
    largest = F.max(F.struct("sets", "shingles", "component"))
    num_sets = F.sum("sets")
    num_shingles = F.sum("shingles")
    grids = component_sizes.groupBy("hub").agg(
        largest["component"].alias("largest"),
        _block_count(
            num_sets - largest["sets"], num_shingles - largest["shingles"]
        ).alias("height"),
        _block_count(num_sets, num_shingles).alias("width"),
    )
    column_tiles = "transform(sequence(0, height - 1), row -> row * width + pmod(xxhash64(node), width))"
    row_tiles = "transform(sequence(0, width - 1), column -> pmod(xxhash64(node), height) * width + column)"
    tiles = f"if(component = largest, {column_tiles}, array_union({column_tiles}, {row_tiles}))"
    return lookup_join(members, grids.filter("height > 0"), "hub").selectExpr(
        "*", f"explode({tiles}) AS tile"
    )


def _find_components(
    members: DataFrame, shingles: DataFrame, percent: int
) -> DataFrame:
    """Return (node, component) for each node connected to a lower-numbered node through verified edges."""

    def compute_components(edges: DataFrame) -> DataFrame:
        return connected_components(
            materialize_compactly(edges.distinct(), like=members), stored=True
        )

    block_counts = members.groupBy("hub").agg(
        _block_count(F.count("*"), F.sum("n_shingles")).alias("blocks")
    )
    with_block_counts = materialize_compactly(
        lookup_join(members, block_counts, "hub"), like=members
    )
    components = compute_components(
        _verify_edges(_overlapping_tiles(with_block_counts), shingles, percent)
    )
    if (multi_block_members := with_block_counts.filter("blocks > 1")).isEmpty():
        return components
    labelled_members = multi_block_members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    tiles = _cross_component_tiles(
        _filter_linkable_members(
            materialize_compactly(labelled_members, like=members), shingles, percent
        )
    )
    known_edges = components.withColumnRenamed("component", "parent")
    return compute_components(
        _verify_edges(tiles, shingles, percent).unionByName(known_edges)
    )


def _find_duplicate_groups(
    docs: DataFrame, percent: int, width: int, miss_probability: float
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``leads`` (true for the group's representative) per document key."""
    if not 0 < percent <= 100:
        raise ValueError(f"the similarity must be 1 to 100 percent, not {percent}")
    sketch_fn = partial(
        sketch_texts,
        width=width,
        banding=Banding.for_similarity(percent / 100, miss_probability),
    )
    sketches = docs.select(
        *document_key(), apply_text_udf(docs, sketch_fn, SKETCH_TYPE).alias("sketch")
    )
    sketched = materialize(sketches.select(*DOCUMENT_KEY, "sketch.*"))
    nodes = materialize(_distinct_sets(sketched))
    members = materialize_compactly(
        _assign_bucket_hubs(nodes), like=nodes.select("node")
    )
    components = _find_components(
        members, materialize(_candidate_shingles(members, nodes, docs, width)), percent
    )

    representatives = lookup_join(
        components,
        nodes.selectExpr("node AS component", "first AS leader"),
        "component",
    )
    representative_by_digest = nodes.join(representatives, "node", "left").selectExpr(
        "digest", "coalesce(leader, first) AS leader"
    )
    documents = sketched.drop("buckets").distinct()
    return lookup_join(
        documents, representative_by_digest, "digest", "left", skew_from=sketched
    ).selectExpr(
        *DOCUMENT_KEY,
        "n_shingles",
        "if(leader IS NULL, doc_id, leader.doc_id) AS component_id",
        "leader IS NULL OR (leader.doc_id <=> doc_id AND leader.text_hash = text_hash) AS leads",
    )


def mark_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept`` to every row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``percent``. The false
    negative rate is ``miss_probability`` for pairs exactly at the threshold, and much lower for more similar pairs.

    One row per group is kept, even with null ids or duplicate rows. A null or blank text has no shingles and
    matches nothing, so each such document is kept once.
    """
    groups = materialize_result(
        docs.sparkSession,
        lambda: _find_duplicate_groups(docs, percent, shingle_words, miss_probability),
    )
    is_kept = F.col("leads") & is_first_occurrence()
    return with_result_columns(
        docs,
        groups,
        n_shingles=F.col("n_shingles"),
        component_id=F.col("component_id"),
        kept=is_kept,
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` marks as ``kept``, with only their original columns."""
    groups = materialize_result(
        docs.sparkSession,
        lambda: _find_duplicate_groups(docs, percent, shingle_words, miss_probability),
    )
    representatives = join_findings(docs, groups).filter("leads")
    return (
        representatives.withColumn("is_first", is_first_occurrence())
        .filter("is_first")
        .select("row.*")
    )
