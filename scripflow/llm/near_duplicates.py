"""Near-duplicate detection with circulant MinHash, LSH banding and exact Jaccard verification.

No step enumerates the pairs in a bucket, and no task receives more than two blocks of documents:

1. Compute each document's band keys in one scan, and deduplicate identical shingle sets.
2. Merge overlapping buckets into candidate pools, so a set is shuffled once, not once per band.
3. Compare the full sets within each block of a pool and emit a spanning forest of the matches.
   Most pools fit in one block. In larger pools, a few anchor members are replicated to every block,
   which connects a dense cluster of any size in linear work.
4. Resolve the remaining pairs in large pools exactly. Prune members that share too few shingles
   with other components to match anything in them. Compare the rest in tiles (pairs of blocks),
   skipping tiles where both blocks belong to the pool's largest component.
5. If that would replicate each set to many tasks, as with templated pages, split the pool with a
   prefix filter first. Two similar sets share one of their few rarest shingles, so each of those
   shingles defines its own pool. Use whichever plan shuffles fewer sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.llm.components import connected_components
from scripflow.llm.frames import (
    broadcast_model,
    count_materialized,
    document_id,
    select_ids_and_texts,
    lookup_join,
    map_slices,
    materialize_text_pass,
    clean_text,
    without,
)
from scripflow.llm.minhash import (
    CirculantMinHash,
    compute_band_keys,
    hash_shingle_sets,
    cluster_similar_sets,
)
from scripflow.llm.words import to_list_array, mix64, counts_to_offsets
from scripflow.session import broadcast_if_small, materialize, get_cpu_partition_count

# Buckets above this size are not merged with smaller buckets, which keeps those pools small.
LARGE_BUCKET_THRESHOLD = 64
# Fixed cost per document, added to its shingle count, for its row in the similarity matrix.
DOCUMENT_OVERHEAD = 256
# Anchors increase the size of each block by about 1 / ANCHOR_SHARE.
ANCHOR_SHARE = 8
# Consider splitting a pool when its average number of tiles per member exceeds this.
TILE_COUNT_THRESHOLD = 8


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Texts match if the Jaccard similarity of their shingle sets is at least `percent` percent.

    A shingle has `shingle_words` words. The default banding misses a pair with probability 3e-6 at
    80% similarity and 7e-9 at 85%. A block holds about `block_shingles` shingles.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 1 << 18
    seed: int = 42


def find_near_duplicate_groups(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the connected component.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle counts
    as one shingle. Null, empty and blank texts never match. Neither do rows with a null id, which
    get a null component. If several texts have the same smallest id, their groups are merged.
    """
    sketches = materialize_text_pass(_compute_sketches(documents, settings))
    unique_sets = materialize(
        sketches.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("size"),
            F.first("buckets").alias("buckets"),
        )
    )
    components = _find_components(
        documents, _assign_candidate_pools(unique_sets), settings
    )
    duplicates = materialize(
        unique_sets.join(components, "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("fingerprint", "copies", F.coalesce("root", "node").alias("root"))
    )
    return lookup_join(sketches, duplicates, "fingerprint", "copies", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the documents with the smallest id in their group or a null id, with all columns."""
    duplicates = find_near_duplicate_groups(documents, settings).filter(
        "doc_id != component_id"
    )
    return without(documents, document_id(), duplicates.select("doc_id"))


def _compute_sketches(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compute each row's shingle count, band keys and, if matchable, 128-bit set fingerprint."""
    broadcast_minhash = broadcast_model(
        documents,
        CirculantMinHash.draw(settings.bands * settings.band_rows, settings.seed),
    )

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        hashes, sizes = hash_shingle_sets(batch["text"], settings.shingle_words)
        band_keys = compute_band_keys(
            broadcast_minhash.value.signatures(hashes, sizes), settings.bands
        )
        return {
            "n_shingles": sizes,
            "fingerprint": _fingerprints(hashes, sizes),
            "buckets": to_list_array(
                np.full(len(sizes), settings.bands), band_keys.ravel()
            ),
        }

    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
    is_matchable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    sketches = map_slices(select_ids_and_texts(documents), sketch_batch, schema)
    return sketches.withColumn(
        "fingerprint", F.when(is_matchable, F.col("fingerprint"))
    )


def _fingerprints(hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    sums = np.zeros((len(sizes), 2), np.uint64)
    for half, values in enumerate((hashes, mix64(hashes))):
        sums[sizes > 0, half] = np.add.reduceat(
            values, counts_to_offsets(sizes)[:-1][sizes > 0]
        )
    return [row.tobytes() for row in sums]


def _assign_candidate_pools(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per `pool` and member. Sets that share a bucket also share a pool."""
    bucket_entries = shingle_sets.select(
        "node", "size", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        bucket_entries.groupBy("bucket")
        .agg(F.min("node").alias("first"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    pool_candidates = materialize(
        lookup_join(bucket_entries, shared_buckets, "bucket", "members")
        .groupBy(
            "node", "size", (F.col("members") > LARGE_BUCKET_THRESHOLD).alias("crowded")
        )
        .agg(F.min("first").alias("first"), F.collect_set("bucket").alias("buckets"))
        .select(
            "node", "size", "crowded", "first", F.explode("buckets").alias("bucket")
        )
    )
    pools = materialize(
        pool_candidates.groupBy("bucket").agg(
            F.xxhash64(F.min("first"), F.max("crowded")).alias("pool"),
            F.count("*").alias("members"),
        )
    )
    return (
        lookup_join(pool_candidates, pools, "bucket", "members")
        .select("pool", "node", "size")
        .distinct()
    )


def _find_components(
    documents: DataFrame, members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Find the connected components formed by similar members of the same pool."""

    def compute_shingle_sets(batch: pa.RecordBatch) -> dict:
        hashes, sizes = hash_shingle_sets(batch["text"], settings.shingle_words)
        return {
            "node": batch["doc_id"],
            "size": sizes,
            "fingerprint": _fingerprints(hashes, sizes),
            "shingles": to_list_array(sizes, hashes.view(np.int64)),
        }

    members = materialize(members)
    pool_stats = materialize(
        members.groupBy("pool").agg(
            _block_count(F.sum(_document_cost()), settings).alias("blocks"),
            F.count("*").alias("members"),
        )
    )
    candidate_ids = broadcast_if_small(
        members.select(F.col("node").alias("doc_id")).distinct()
    )
    candidates = documents.select(document_id(), clean_text()).join(
        candidate_ids, "doc_id", "left_semi"
    )
    schema = "node long, size long, fingerprint binary, shingles array<long>"
    shingle_sets = materialize_text_pass(
        map_slices(candidates, compute_shingle_sets, schema)
    )
    if count_materialized(shingle_sets) > count_materialized(candidate_ids):
        shingle_sets = materialize(shingle_sets.dropDuplicates(["node", "fingerprint"]))
    members = lookup_join(members, pool_stats, "pool", "members")

    num_blocks = F.col("blocks")
    is_anchor = F.pmod(F.xxhash64("node"), num_blocks * ANCHOR_SHARE) == 0
    tiles = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(_block_id(num_blocks))
    )
    components = connected_components(
        _find_similarity_edges(
            members.withColumn("tiles", tiles), shingle_sets, settings
        )
    )
    if not count_materialized(pool_stats.filter("blocks > 1")):
        return components
    members = members.filter("blocks > 1")
    bridged = _find_cross_component_shingles(members, shingle_sets, components)
    unresolved = _filter_unresolved_members(members, bridged, settings)
    extra_edges = _find_similarity_edges(
        _settling_tiles(unresolved, bridged, settings), shingle_sets, settings
    )
    return connected_components(components.union(extra_edges))


def _find_cross_component_shingles(
    members: DataFrame, shingle_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return one row per member and shingle, for shingles that also occur under another `root`.

    `holders` counts the members that contain the shingle, and `kin` is a hash of their ids.
    Shingles found in exactly the same members, such as those around one word, have the same `kin`.
    """
    node_roots = members.select("node").distinct().join(components, "node", "left")
    node_roots = broadcast_if_small(
        node_roots.withColumn("root", F.coalesce("root", "node"))
    )
    shingles = materialize(shingle_sets.join(node_roots, "node")).select(
        "node", "size", "root", F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("node")).alias("kin"),
            (F.min("root") != F.max("root")).alias("bridge"),
        )
        .filter("bridge")
    )
    return lookup_join(shingles, shared_shingles, "shingle", "holders")


def _filter_unresolved_members(
    members: DataFrame, bridged: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Keep the members that could still match a member with a different `root`.

    A set's overlap with any such member is at most its number of cross-component shingles. This
    upper bound must meet the threshold at least against the smallest set in the pool. `spare` is
    the number of shingles by which it exceeds the required overlap.
    """
    overlap_bounds = (
        bridged.groupBy("node", "size", "root")
        .agg(F.count("*").alias("overlap"))
        .filter(100 * F.col("overlap") >= settings.percent * F.col("size"))
    )
    candidates = materialize(
        members.select("pool", "node", "size").join(overlap_bounds, ["node", "size"])
    )
    pool_stats = candidates.groupBy("pool").agg(
        F.min("size").alias("least"), F.count("*").alias("members")
    )
    percent = settings.percent
    slack_expr = f"{100 + percent} * overlap - {percent} * (size + least)"
    return (
        lookup_join(candidates, materialize(pool_stats), "pool", "members")
        .filter(f"{slack_expr} >= 0")
        .selectExpr(
            "pool",
            "node",
            "size",
            "root",
            f"({slack_expr}) div {100 + percent} AS spare",
        )
    )


def _settling_tiles(
    members: DataFrame, bridged: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Assign comparison tiles, first splitting a pool by prefix if that shuffles fewer sets."""
    baseline_tiles = _assign_comparison_tiles(members, settings)
    costly_pools = materialize(
        baseline_tiles.groupBy("pool")
        .agg(F.sum("routes").alias("cost"), F.count("*").alias("load"))
        .filter(F.col("cost") > TILE_COUNT_THRESHOLD * F.col("load"))
    )
    if not count_materialized(costly_pools):
        return baseline_tiles
    prefix_expr = (
        "slice(sort_array(collect_list(struct(holders, kin))), 1, int(spare) + 1).kin"
    )
    costly_members = lookup_join(
        baseline_tiles.select("pool", "node", "size", "spare"),
        costly_pools,
        "pool",
        "load",
    )
    max_slack = costly_members.groupBy("node", "size").agg(
        F.max("spare").alias("spare")
    )
    prefixes = materialize(
        bridged.join(broadcast_if_small(max_slack), ["node", "size"])
        .groupBy("node", "size", "root", "spare")
        .agg(F.expr(f"array_distinct({prefix_expr}) AS kin"))
        .join(costly_members.select("pool", "node", "size"), ["node", "size"])
    ).withColumn("kin", F.explode("kin"))
    pools_to_split = materialize(
        prefixes.groupBy("pool", "kin")
        .agg(
            (F.count("*") * _block_count(F.sum(_document_cost()), settings)).alias(
                "after"
            )
        )
        .groupBy("pool")
        .agg(F.sum("after").alias("after"))
        .join(costly_pools, "pool")
        .filter("after < cost")
    )
    split_members = lookup_join(prefixes, pools_to_split, "pool", "load").select(
        "kin", "node", "size", "root"
    )
    split_members = _assign_comparison_tiles(
        split_members.distinct().withColumnRenamed("kin", "pool"), settings
    )
    unsplit_members = lookup_join(
        baseline_tiles, pools_to_split, "pool", "load", "left"
    ).filter("load IS NULL")
    return split_members.union(unsplit_members.select(split_members.columns))


def _assign_comparison_tiles(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Add `tiles` covering every pair in a pool, except pairs within its largest component.

    That component's blocks are numbered after the `outer` blocks, which hold all other members.
    `routes` is the number of tiles a member is assigned to.
    """
    members = materialize(members)
    pool_stats = materialize(
        members.groupBy("pool", "root")
        .agg(F.sum(_document_cost()).alias("weight"), F.count("*").alias("members"))
        .groupBy("pool")
        .agg(
            F.max_by("root", F.struct("weight", "root")).alias("largest"),
            _block_count(F.max("weight"), settings).alias("inner"),
            _block_count(F.sum("weight") - F.max("weight"), settings).alias("outer"),
            F.sum("members").alias("members"),
        )
        .filter(F.col("outer") > 0)
    )
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    in_largest = F.col("root") == F.col("largest")
    block_id = F.when(in_largest, num_outer + _block_id(num_inner)).otherwise(
        _block_id(num_outer)
    )
    num_tiles = F.when(in_largest, num_outer).otherwise(num_outer + num_inner)
    other_ids = F.sequence(F.lit(0), num_tiles - 1)
    tiles = F.transform(
        other_ids,
        lambda other: F.greatest(block_id, other) * num_outer
        + F.least(block_id, other),
    )
    joined = lookup_join(members, pool_stats, "pool", "members")
    return joined.select(
        *members.columns, tiles.alias("tiles"), num_tiles.alias("routes")
    )


def _find_similarity_edges(
    members: DataFrame, shingle_sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Shuffle each member's set to its `tiles` and return a spanning forest of matches per tile."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        hashes = tile["shingles"].combine_chunks().flatten()
        roots = nodes[
            cluster_similar_sets(
                hashes.to_numpy(), tile["size"].to_numpy(), settings.percent
            )
        ]
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    tile_assignments = members.select(
        "pool", F.explode("tiles").alias("tile"), "node", "size"
    )
    return materialize_text_pass(
        shingle_sets.select("node", "size", "shingles")
        .join(broadcast_if_small(tile_assignments), ["node", "size"])
        .repartition(get_cpu_partition_count(members.sparkSession), "pool", "tile")
        .groupBy("pool", "tile")
        .applyInArrow(build_spanning_forest, "node long, root long")
    )


def _document_cost() -> Column:
    return F.col("size") + DOCUMENT_OVERHEAD


def _block_count(weight: Column, settings: NearDuplicateSettings) -> Column:
    return F.ceil(weight / settings.block_shingles)


def _block_id(count: Column) -> Column:
    return F.pmod(F.xxhash64("node"), count)
