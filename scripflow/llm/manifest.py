"""Build a Merkle manifest: one root digest for a dataset and an inclusion proof for each row.

Each shard's rows are the leaves of one tree, and the shards' `subroot`s are the leaves of the
top-level tree that yields the `root`. Each tree is built by a rollup of nested structs:

1. Split each leaf's rank into a block number and one digit column per level within the block.
2. Aggregate away the digits, least significant first, without another shuffle. Each step nests the
   child structs in their parent, until each block is a single row holding its whole subtree.
3. Recurse with the block roots as ranked leaves, so no task holds more than one block of a tree.
4. Attach to each block the Merkle path of its root, then transform and explode its children level
   by level to extend that path to every leaf. Sibling lookups never need a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.errors import InputError
from scripflow.operators.ranking import with_position_range_partitioned, with_position
from scripflow.session import materialize, get_cpu_partition_count

# One proof step per level: the concatenated digests of the siblings before and after the node.
PROOF_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class ManifestSettings:
    """Settings for building a Merkle manifest.

    Each leaf hashes the `fields` of a row, and leaves are sorted by `key` within their `shard`.
    A node has up to `arity` children. `block_nodes` is the approximate maximum number of leaves
    nested in one row; it affects the query plan but not the result.
    """

    key: str = "doc_id"
    shard: str = "lang"
    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 2
    block_nodes: int = 1024

    def __post_init__(self):
        if not 2 <= self.arity <= self.block_nodes:
            raise InputError(
                "The arity must be at least 2, and at most the size of a block."
            )


def leaf_digest(cols: Iterable[Column]) -> Column:
    """Return the SHA-256 of the values, each prefixed with its byte length or encoded as '-' if null."""
    texts = (col.cast("string") for col in cols)
    prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return _sha256(*(F.coalesce(part, F.lit("-")) for part in prefixed))


def build_manifest(
    df: DataFrame,
    settings: ManifestSettings = ManifestSettings(),
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's key, any `extra_cols`, and its `leaf`, `subroot`, `root` and `proof`.

    While a level has more than one node, each group of `arity` consecutive nodes is hashed into a
    parent, including a final group of one. Null keys and the null shard sort first, and ties on the
    key are broken by leaf digest. Each duplicate row gets its own leaf. Null and empty texts hash
    differently, and an empty table produces an empty manifest. Texts are read once and never
    shuffled.
    """
    leaf = leaf_digest(map(F.col, settings.fields)).alias("digest")
    leaves = materialize(
        df.select(
            F.struct(F.col(settings.shard).alias("shard")).alias("tree"),
            F.struct(leaf, F.struct(settings.key, *extra_cols).alias("row")).alias(
                "node"
            ),
            # Tiebreaker that lets the sort split a long run of duplicate rows across partitions.
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    sort_cols = [F.col("node.row")[settings.key], "node.digest", "copy"]
    ranked = _to_zero_based_rank(
        with_position_range_partitioned(leaves, ["tree"], sort_cols)
    )
    with_paths = _with_merkle_paths(
        ranked, settings, partial(_build_shard_paths, settings=settings)
    )
    return with_paths.select("node.row.*", F.col("node.digest").alias("leaf"), "path.*")


def verify_leaves(manifest: DataFrame, leaf_col: str) -> DataFrame:
    """Add `folded_root`, recomputed from `leaf_col` and its proof, and a `verified` flag."""

    def apply_proof_step(digest: Column, step: Column) -> Column:
        return _sha256(step["before"], digest, step["after"])

    with_root = manifest.withColumn(
        "folded_root", F.aggregate("proof", F.col(leaf_col), apply_proof_step)
    )
    return with_root.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def audit_copy(
    copy_df: DataFrame,
    manifest: DataFrame,
    root: str,
    settings: ManifestSettings = ManifestSettings(),
) -> DataFrame:
    """Reconcile a copy of a dataset against the trusted `root`, by key and `leaf`.

    The `finding` is 'missing' where the manifest proves more matching rows than the copy has, and
    'unproven' where it proves fewer. A modified row is therefore reported as both, and intact rows
    are not reported. The manifest need not be trusted: entries that fail verification are ignored.
    """
    key = F.col(settings.key)
    verified = verify_leaves(manifest, "leaf").filter(F.col("folded_root") == root)
    copy_leaves = copy_df.select(
        key, leaf_digest(map(F.col, settings.fields)), F.lit(1)
    )
    return (
        verified.select(key, "leaf", F.lit(-1).alias("surplus"))
        .union(copy_leaves)
        .groupBy(key, "leaf")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .select(
            key, "leaf", F.expr("IF(surplus < 0, 'missing', 'unproven') AS finding")
        )
    )


def _with_merkle_paths(
    nodes: DataFrame,
    settings: ManifestSettings,
    root_paths_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return `tree`, `node` and the full Merkle `path` for nodes with a `rank` within their `tree`.

    `root_paths_fn` returns the path of each tree's root.
    """
    max_rank = nodes.agg(F.max("rank")).first()[0] or 0
    target_block_size = min(max_rank + 1, settings.block_nodes)
    num_levels = next(
        level for level in count() if settings.arity**level >= target_block_size
    )
    blocks = materialize(_build_subtrees(nodes, settings.arity, num_levels))
    block_roots = blocks.select(
        "tree", "rank", F.struct("rank", "node.digest").alias("node")
    )
    if max_rank < settings.arity**num_levels:
        paths = root_paths_fn(block_roots)
    else:
        paths = _with_merkle_paths(block_roots, settings, root_paths_fn).select(
            "tree", "node.rank", "path"
        )
    df = (
        blocks.unionByName(paths, allowMissingColumns=True)
        .repartition(get_cpu_partition_count(nodes.sparkSession), "tree", "rank")
        .groupBy("tree", "rank")
        .agg(
            *(F.first(name, ignorenulls=True).alias(name) for name in ("node", "path"))
        )
    )
    for _ in range(num_levels):
        df = df.select("tree", F.inline(F.transform("node.children", _child_with_path)))
    return df.select("tree", "node", "path")


def _build_subtrees(nodes: DataFrame, arity: int, num_levels: int) -> DataFrame:
    """Return one `node` per block, with `num_levels` levels of nested `children`."""
    digit_cols = [f"digit_{level}" for level in range(num_levels)]
    df = nodes.selectExpr(
        "tree",
        "node",
        f"rank div {arity**num_levels} AS block",
        *(
            f"(rank div {arity**level}) % {arity} AS {name}"
            for level, name in enumerate(digit_cols)
        ),
    ).repartition(get_cpu_partition_count(nodes.sparkSession), "tree", "block")
    while digit_cols:
        lowest_digit, *digit_cols = digit_cols
        children = F.sort_array(F.collect_list(F.struct(lowest_digit, "node")))["node"]
        # A node that is alone in the first group of its level is the root, so it is not rehashed.
        is_root = (F.greatest(F.lit(0), "block", *digit_cols) == 0) & (
            F.size("children") == 1
        )
        child_digests = F.array_join("children.digest", "")
        digest = (
            F.when(is_root, child_digests)
            .otherwise(_sha256(child_digests))
            .alias("digest")
        )
        df = df.groupBy("tree", "block", *digit_cols).agg(children.alias("children"))
        df = df.select(
            "tree", "block", *digit_cols, F.struct(digest, "children").alias("node")
        )
    return df.withColumnRenamed("block", "rank")


def _child_with_path(child: Column, place: Column) -> Column:
    child_digests = F.col("node.children.digest")
    path = F.col("path")
    step = F.struct(
        F.array_join(F.slice(child_digests, 1, place), "").alias("before"),
        F.array_join(
            F.slice(child_digests, place + 2, F.size(child_digests)), ""
        ).alias("after"),
    )
    extended_path = path.withField("proof", F.concat(F.array(step), path["proof"]))
    is_root = child["digest"] == F.col("node.digest")
    return F.struct(
        child.alias("node"),
        F.when(is_root, path).otherwise(extended_path).alias("path"),
    )


def _build_shard_paths(tops: DataFrame, settings: ManifestSettings) -> DataFrame:
    shards = tops.select(
        F.lit(0).alias("tree"), F.struct("tree", "node.digest").alias("node")
    )
    ranked = _to_zero_based_rank(with_position(materialize(shards), ["tree"], ["node"]))
    return _with_merkle_paths(ranked, settings, _build_root_path).select(
        "node.tree",
        F.lit(0).alias("rank"),
        F.col("path").withField("subroot", F.col("node.digest")).alias("path"),
    )


def _build_root_path(top: DataFrame) -> DataFrame:
    path_expr = f"struct(node.digest AS subroot, node.digest AS root, CAST(array() AS {PROOF_TYPE}) AS proof)"
    return top.selectExpr("tree", "rank", f"{path_expr} AS path")


def _to_zero_based_rank(df: DataFrame) -> DataFrame:
    return df.selectExpr("tree", "position - 1 AS rank", "node")


def _sha256(*cols: Column) -> Column:
    return F.sha2(F.concat(*cols), 256)
