"""Compare candidates that share an LSH bucket but not yet a group, in tasks of bounded size.

Each such *active* bucket is split into blocks, and a task processes one pair of blocks (a *tile*)
at a time. Pairs are generated and pruned within the task, which emits only links that merge groups.

``members`` has ``node, group, buckets, bytes``, and ``candidates`` has ``node, signature, text``.
In the helpers, ``held`` contains the nodes' exploded shingles and ``seats`` their block assignments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    explode_outer,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from kinpath.llm.minhash import MinHash, stack_signatures
from kinpath.llm.prefixes import prefix_buckets
from kinpath.llm.words import slice_by_bytes
from kinpath.operators.components import find_connected_components
from kinpath.operators.joins import skew_join
from kinpath.storage.scratch import materialize, materialize_with_metrics

# Target number of nodes per block, reduced if their texts would exceed the byte limit.
BLOCK_NODES = 256
_BLOCK_BYTES = 4 << 20

# Identifies hot buckets: above this many tiles per node, counting shingles is cheaper than tiling.
_IS_THRONGED = "other_blocks > 8"

# The ``sides`` value for nodes that have too many unique shingles to match each other.
_DISTINCTIVE = 0


def merge_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups in ``members`` connected by ``a, b`` links, keeping the smallest group id."""
    links, metrics = materialize_with_metrics(links, links="count(*)")
    if not metrics["links"]:
        return members
    components = find_connected_components(links).toDF("group", "merged")
    joined = skew_join(members, components, "group", "left")
    return materialize(
        joined.withColumn("group", coalesce("merged", "group")).drop("merged")
    )


def merge_within_buckets(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, block_nodes: int
) -> DataFrame:
    """Merge all groups in ``members`` that are linked by a matching pair of candidates.

    Hot buckets are processed last, after the other buckets have produced most of the links, and
    are first pruned of nodes that cannot form another link. If hot buckets remain, their nodes are
    rebucketed by their rarest shingles.
    """

    def explode_memberships(df: DataFrame) -> DataFrame:
        weight = f"least(greatest(bytes, {_BLOCK_BYTES // block_nodes}), {_BLOCK_BYTES}) AS weight"
        sides = "array(xxhash64(group)) AS sides"
        return df.selectExpr(
            "node", "group", sides, weight, "explode(buckets) AS bucket"
        )

    buckets, metrics = materialize_with_metrics(
        _find_active_buckets(explode_memberships(members)),
        throngs=f"any({_IS_THRONGED})",
    )
    assignments = _assign_blocks(
        explode_memberships(members), buckets.where(f"NOT {_IS_THRONGED}")
    )
    members = merge_groups(members, _links_in_tiles(assignments, candidates, minhash))
    if not metrics["throngs"]:
        return members
    hot_memberships = skew_join(
        explode_memberships(members), buckets.where(_IS_THRONGED), "bucket", "left_semi"
    )
    hot_memberships = materialize(hot_memberships)
    shingles = _explode_shingles(hot_memberships, candidates, minhash)
    assignments = _cheapest_assignments(
        materialize(_prune_memberships(hot_memberships, shingles, minhash)),
        shingles,
        minhash,
    )
    return merge_groups(members, _links_in_tiles(assignments, candidates, minhash))


def _cheapest_assignments(
    memberships: DataFrame, held: DataFrame, minhash: MinHash
) -> DataFrame:
    """Assign nodes to blocks in their current buckets, or in prefix buckets if that is cheaper."""
    buckets, metrics = materialize_with_metrics(
        _find_active_buckets(memberships),
        throngs=f"any({_IS_THRONGED})",
        cost="sum(cost)",
    )
    if metrics["throngs"]:
        nodes = materialize(
            memberships.select("node", "group", "sides", "weight").distinct()
        )
        rebucketed = prefix_buckets(
            nodes, held, minhash.threshold, _find_active_buckets, metrics["cost"]
        )
        if rebucketed is not None:
            first_band_bucket = (
                f"pmod(bucket, {2**62 // minhash.bands}) * {minhash.bands}"
            )
            memberships = materialize(
                rebucketed.withColumn("bucket", expr(first_band_bucket))
            )
            buckets = materialize(_find_active_buckets(memberships))
    return _assign_blocks(memberships, buckets)


def _find_active_buckets(memberships: DataFrame) -> DataFrame:
    """Return the block counts and cost of each bucket that has pairs to compare.

    Nodes that share a value in ``sides`` (the first value identifies their group) need no
    comparison. A bucket's largest side therefore gets dedicated blocks, which are never paired with
    each other. ``cost`` estimates the total weight of the nodes once replicated across its tiles.
    """
    return (
        memberships.selectExpr("bucket", "weight", "posexplode(sides) AS (nth, side)")
        .groupBy("bucket", "nth", "side")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(weight, side)) main"),
            expr("sum(IF(nth = 0, weight, 0)) total"),
        )
        .where("total > main.weight")
        .selectExpr(
            "bucket",
            "main.side AS main_side",
            f"ceil(main.weight / {_BLOCK_BYTES}) AS main_blocks",
            f"ceil((total - main.weight) / {_BLOCK_BYTES}) AS other_blocks",
            "double(total) * other_blocks AS cost",
        )
    )


def _explode_shingles(
    memberships: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``node, label, shingle`` for each node's shingles; ``label`` is the group's hash."""

    @arrow_udf("ARRAY<BIGINT>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch)
        ):
            yield pa.array(
                [shingles.view(np.int64) for shingles in minhash.shingle_sets(texts)]
            )

    nodes = memberships.select("node", xxhash64("group").alias("label")).distinct()
    with_shingles = nodes.join(candidates, "node").withColumn(
        "shingles", compute_shingles("text")
    )
    return materialize(
        with_shingles.select(
            "node", "label", explode_outer("shingles").alias("shingle")
        )
    )


def _prune_memberships(
    memberships: DataFrame, held: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop the memberships of nodes that provably cannot link to another group.

    Documents generated from one template collide in the same buckets without being near-duplicates.
    A shingle is *unique* if no other group in these buckets has it. Let ``r`` be a node's ratio of
    unique to shared shingles. The similarity of two nodes is then at most 1 / (1 + r + r'), so
    nodes above half the maximum ratio also share a side and are not compared with each other.
    """
    shingle_flags = held.groupBy("shingle").agg(
        expr("min(label) < max(label) AS is_shared")
    )
    ratios = (
        skew_join(
            held, materialize(shingle_flags.where("is_shared")), "shingle", "left"
        )
        .groupBy("node")
        .agg(
            expr("count_if(is_shared IS NULL) / greatest(count(is_shared), 1) AS ratio")
        )
    )
    # The epsilon prevents rounding errors from excluding a pair that is exactly at the threshold.
    max_ratio = 1 / minhash.threshold - 1 + 1e-9
    sides = expr(
        f"IF(2 * ratio > {max_ratio}, array_append(sides, {_DISTINCTIVE}L), sides)"
    )
    return memberships.join(ratios.where(f"ratio <= {max_ratio}"), "node").withColumn(
        "sides", sides
    )


def _assign_blocks(memberships: DataFrame, active_buckets: DataFrame) -> DataFrame:
    """Return ``node, group, places`` with each node's block and partner block count per bucket."""
    is_main = "array_contains(sides, main_side)"
    block = f"""IF({is_main}, other_blocks + pmod(xxhash64(node), main_blocks),
                   pmod(xxhash64(node), other_blocks)) AS block"""
    partners = f"other_blocks + IF({is_main}, 0, main_blocks) AS partners"
    return (
        skew_join(memberships, active_buckets, "bucket")
        .groupBy("node", "group")
        .agg(expr(f"collect_list(struct(bucket, {block}, {partners})) AS places"))
    )


def _links_in_tiles(
    seats: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return group links, prefiltering by signature and joining texts only for remaining pairs."""

    def group_by_tile(df: DataFrame) -> DataFrame:
        assignment = struct(*df.drop("tile").columns)
        return df.groupBy("tile").agg(sort_array(collect_list(assignment)))

    def filter_by_signature(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, assignments in (batch.columns for batch in batches):
            candidate_mask = np.zeros(len(assignments.values), bool)
            for tile, tile_rows, offset in zip(
                tiles, assignments, assignments.offsets.to_numpy()
            ):
                candidate_mask[
                    offset
                    + _find_candidate_pairs(tile.as_py(), tile_rows.values, minhash)
                ] = True
            rows = pa.RecordBatch.from_struct_array(assignments.values)
            rows = rows.add_column(
                0, "tile", tiles.take(assignments.value_parent_indices())
            )
            yield rows.filter(candidate_mask)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, tile_rows in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            pairs = _find_candidate_pairs(tile.as_py(), tile_rows.values, minhash)
            links = _find_spanning_links(pairs, tile_rows.values, minhash)
            groups = tile_rows.values.field("group")
            yield pa.record_batch(
                {"a": groups.take(links[:, 0]), "b": groups.take(links[:, 1])}
            )

    is_earlier_band = f"other -> other % {minhash.bands} < bucket % {minhash.bands}"
    tile_members = (
        seats.join(candidates.select("node", "signature"), "node")
        .selectExpr("*", "inline(places)")
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
        .selectExpr(
            "struct(bucket, least(block, partner) AS low, greatest(block, partner) AS high) tile",
            "node",
            "group",
            "xxhash64(group) AS label",
            "block",
            "signature",
            f"filter(places.bucket, {is_earlier_band}) AS earlier_buckets",
        )
    )
    prefiltered = group_by_tile(tile_members).mapInArrow(
        filter_by_signature, tile_members.schema.toNullable()
    )
    with_texts = prefiltered.join(candidates.select("node", "text"), "node")
    return group_by_tile(with_texts).mapInArrow(
        verify_pairs, seats.selectExpr("group a", "group b").schema
    )


def _find_candidate_pairs(
    tile: dict, seats: pa.StructArray, minhash: MinHash
) -> np.ndarray:
    """Return the pairs of row indices that belong to this tile and pass the sequential test."""
    labels, blocks = (seats.field(name).to_numpy() for name in ("label", "block"))
    pair_mask = labels[:, None] < labels
    if tile["low"] != tile["high"]:
        pair_mask &= blocks[:, None] != blocks
    # Compare each pair only in the first band where it collides.
    earlier_buckets = seats.field("earlier_buckets")
    buckets = earlier_buckets.flatten().to_numpy()
    codes_by_band = np.tile(
        -1 - np.arange(len(seats), dtype=np.int32), (minhash.bands, 1)
    )
    _, bucket_codes = np.unique(buckets, return_inverse=True)
    codes_by_band[
        buckets % minhash.bands, earlier_buckets.value_parent_indices().to_numpy()
    ] = bucket_codes
    for band_codes in codes_by_band[np.unique(buckets % minhash.bands)]:
        pair_mask &= band_codes[:, None] != band_codes
    return minhash.plausible(
        stack_signatures(seats.field("signature")), np.argwhere(pair_mask)
    )


def _find_spanning_links(
    pairs: np.ndarray, seats: pa.StructArray, minhash: MinHash
) -> np.ndarray:
    """Return the pairs that pass the exact similarity test, skipping those already connected."""
    labels, shingle_sets = seats.field("label").to_pylist(), minhash.shingle_sets(
        seats.field("text")
    )
    links = []
    for left, right in minhash.similar_pairs(shingle_sets, pairs).tolist():
        left_label, right_label = labels[left], labels[right]
        if left_label != right_label:
            labels = [left_label if label == right_label else label for label in labels]
            links.append((left, right))
    return np.array(links, np.int64).reshape(-1, 2)
