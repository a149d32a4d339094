"""Near-duplicate document clustering that avoids enumerating all pairs within a group.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Nodes that share a band of their MinHash signature share an LSH *bucket* and become candidates.
3. Each candidate is compared with the most central node in its buckets. This resolves a group of
   any number of copies with one comparison per member.
4. In buckets that still contain multiple groups, ``tiles`` compares the cross-group pairs.

Each comparison runs a sequential test on the signatures first, then verifies the remaining pairs
exactly on the full shingle sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, expr, first

from kinpath.llm.columns import doc_id_from_key, document_key, pack_keyed_rows
from kinpath.llm.minhash import SIGNATURE_TYPE, MinHash, stack_signatures
from kinpath.llm.tiles import BLOCK_NODES, merge_groups, merge_within_buckets
from kinpath.llm.words import slice_by_bytes, use_small_batches
from kinpath.operators.joins import skew_join
from kinpath.storage.scratch import keeps_only_result, materialize


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every input row.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and
    ``kept`` is true if it equals the row's own id. Texts without words are never linked. Rows with
    a null id are linked as usual, and have a null ``component_id`` only if every id in their group
    is null. Duplicate rows get the same result; rows with the same id but different texts are
    treated as separate documents.
    """
    groups = _assign_representatives(documents, minhash, block_nodes).select(
        doc_id_from_key("key").alias("doc_id"),
        "n_shingles",
        doc_id_from_key("keeper").alias("component_id"),
    )
    return groups.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each of the ``near_duplicate_groups``.

    Rows with the same id and text are deduplicated to a single row.
    """
    duplicate_keys = (
        _assign_representatives(documents, minhash, BLOCK_NODES)
        .where("key != keeper")
        .select("key")
    )
    # The texts are shuffled only once, regardless of the join strategy.
    rows = pack_keyed_rows(documents).join(
        duplicate_keys.distinct(), "key", "left_anti"
    )
    return rows.dropDuplicates(["key"]).select("row.*")


@keeps_only_result
def _assign_representatives(
    documents: DataFrame, minhash: MinHash, block_nodes: int
) -> DataFrame:
    """Return ``key, n_shingles, keeper`` per row, where ``keeper`` is its group's smallest key."""
    use_small_batches(documents)
    texts = documents.select(document_key(), "text")
    sketches = materialize(_compute_sketches(texts, minhash))
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("key").alias("node"), first("signature").alias("signature"))
    )
    candidates = materialize(_find_candidates(nodes, texts, minhash))
    members = candidates.selectExpr(
        "node", "node AS group", "set_digest", "buckets", "octet_length(text) AS bytes"
    )
    members = merge_groups(members, _link_to_centres(candidates, minhash))
    members = merge_within_buckets(members, candidates, minhash, block_nodes)

    groups = nodes.join(members.select("set_digest", "group"), "set_digest", "left")
    representatives = materialize(
        groups.selectExpr("set_digest", "coalesce(group, node) AS keeper")
    )
    return skew_join(
        sketches.drop("signature"), representatives, "set_digest", "left"
    ).selectExpr("key", "n_shingles", "coalesce(keeper, key) AS keeper")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    @arrow_udf("n_shingles BIGINT, set_digest BINARY, signature BINARY")
    def compute_sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for shingle_sets in (
                minhash.shingle_sets(batch[chunk]) for chunk in slice_by_bytes(batch)
            ):
                columns = {
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": [
                        minhash.signature(shingles).tobytes()
                        for shingles in shingle_sets
                    ],
                }
                yield pa.record_batch(columns).to_struct_array()

    return texts.select("key", compute_sketch("text").alias("sketch")).select(
        "key", "sketch.*"
    )


def _find_candidates(nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return nodes that share a bucket, with their shared ``buckets``, ``text`` and ``centrality``.

    Centrality is the total size of a node's shared buckets, since the original of many edited
    copies shares the most bands with them. A bucket id modulo the band count is its band index.
    """
    band_bytes = minhash.band_rows * SIGNATURE_TYPE.itemsize
    band_hash_expr = (
        f"xxhash64(substring(signature, band * {band_bytes} + 1, {band_bytes}))"
    )
    bucket_expr = (
        f"pmod({band_hash_expr}, {2**62 // minhash.bands}) * {minhash.bands} + band"
    )
    bucket_array_expr = (
        f"transform(sequence(0, {minhash.bands - 1}), band -> {bucket_expr})"
    )
    memberships = nodes.selectExpr(
        "node", f"explode_outer({bucket_array_expr}) AS bucket"
    )
    # The number of shared buckets grows with the corpus, so never broadcast them.
    shared_buckets = materialize(
        memberships.groupBy("bucket").count().where("count > 1")
    )
    candidates = (
        skew_join(memberships, shared_buckets.hint("merge"), "bucket")
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )
    with_texts = texts.toDF("node", "text").join(
        materialize(candidates.join(nodes, "node")), "node"
    )
    return with_texts.dropDuplicates(["node"])


def _link_to_centres(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    memberships = candidates.selectExpr(
        "node", "centrality", "explode(buckets) AS bucket"
    )
    centres = memberships.groupBy("bucket").agg(
        expr("max(struct(centrality, node)) AS best")
    )
    assignments = materialize(
        skew_join(memberships, centres, "bucket")
        .groupBy("node")
        .agg(expr("max(best).node AS centre"))
        .where("node != centre")
    )
    node_data = candidates.select("node", "signature", "text")
    centre_data = node_data.toDF("centre", "centre_signature", "centre_text")
    candidate_pairs = skew_join(
        assignments.join(node_data, "node"), centre_data, "centre", like=assignments
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            signatures = stack_signatures(rows["signature"], rows["centre_signature"])
            pairs = np.arange(len(signatures)).reshape(2, -1).T
            rows = rows.take(minhash.plausible(signatures, pairs)[:, 0])
            shingle_sets = (
                minhash.shingle_sets(rows[name]) for name in ("text", "centre_text")
            )
            is_similar = pa.array(map(minhash.similar, *shingle_sets), pa.bool_())
            yield rows.select(["node", "centre"]).filter(is_similar)

    return candidate_pairs.mapInArrow(verify_pairs, assignments.schema).toDF("a", "b")
