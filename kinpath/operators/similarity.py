"""Find parents with similar historical child sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinpath.functions.ids import ROOT
from kinpath.operators.joins import skew_join
from kinpath.operators.ordered import OrderedRows, sum_before
from kinpath.storage.scratch import materialize

# Relax the bounds by this factor so that floating-point error never drops a matching pair.
_FLOAT_TOLERANCE_FACTOR = 1 - 1e-9


def find_similar_parents(
    updates: DataFrame, threshold: float, min_children: int
) -> DataFrame:
    """Return ``parent_a, parent_b, similarity`` for pairs with Jaccard similarity >= ``threshold``.

    A parent's set contains every child ever assigned to it, excluding itself. With each set sorted
    by ascending child frequency, two similar sets must have overlapping prefixes (prefix filtering;
    Xiao et al., 2008). Joining only the prefixes keeps very frequent children from generating
    candidate pairs, without missing any match.
    """
    edges = updates.where(f"parent_id NOT IN ('{ROOT}', child_id)")
    memberships = materialize(edges.selectExpr("parent_id", "child_id").distinct())
    ranked = materialize(
        _rank_members(memberships, threshold * _FLOAT_TOLERANCE_FACTOR, min_children)
    )
    return _verify_candidate_pairs(
        _generate_candidate_pairs(ranked, threshold * _FLOAT_TOLERANCE_FACTOR),
        ranked,
        threshold,
    )


def _rank_members(
    memberships: DataFrame, threshold: float, min_children: int
) -> DataFrame:
    """Rank each set's members rarest first and return ``parent_id, child_id, size, remaining``.

    ``remaining`` is the number of members at or after the current one. Children with a single
    parent sort first and cannot match, so they only count toward ``size``. Sets with too many of
    them cannot reach the threshold and are pruned.
    """
    child_frequencies = (
        memberships.groupBy("child_id")
        .agg(expr("count(*) AS parents"))
        .where("parents > 1")
    )
    with_frequency = materialize(
        skew_join(memberships, child_frequencies, "child_id", "left")
    )
    eligible_sets = (
        with_frequency.groupBy("parent_id")
        .agg(expr("count(*) AS size"), expr("count(parents) AS shared"))
        .where(f"size >= {min_children} AND shared >= {threshold}D * size")
    )
    shared_members = with_frequency.where("parents IS NOT NULL").selectExpr(
        "parent_id",
        "child_id",
        "concat(lpad(string(parents), 19, '0'), child_id) AS rarity",
    )
    return (
        OrderedRows.by(
            skew_join(shared_members, eligible_sets, "parent_id"),
            ["parent_id"],
            "rarity",
            like=shared_members,
        )
        .scan(rarer=sum_before("1"))
        .rows.selectExpr("parent_id", "child_id", "size", "shared - rarer AS remaining")
    )


def _generate_candidate_pairs(ranked: DataFrame, threshold: float) -> DataFrame:
    """Return the (smaller, larger) set pairs that pass the prefix and positional filters."""

    def select_prefix(side: str, min_fraction: float) -> DataFrame:
        return ranked.where(f"remaining >= {min_fraction}D * size").selectExpr(
            "child_id",
            f"parent_id AS {side}_id",
            f"size AS {side}_size",
            f"remaining AS {side}_remaining",
        )

    min_overlap_fraction = threshold / (1 + threshold)
    pairs = skew_join(
        select_prefix("large", threshold),
        select_prefix("small", 2 * min_overlap_fraction),
        "child_id",
        where=f"""(small_size, small_id) < (large_size, large_id)
            AND least(small_remaining, large_remaining)
                >= {min_overlap_fraction}D * (small_size + large_size)""",
    )
    return pairs.selectExpr(
        "small_id", "large_id", "small_size + large_size AS sizes"
    ).distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, ranked: DataFrame, threshold: float
) -> DataFrame:
    """Keep the candidates whose exact Jaccard similarity is at least ``threshold``.

    The overlap is counted by looking up the smaller set's members in the larger set.
    """
    small_members = ranked.selectExpr("parent_id AS small_id", "child_id")
    large_members = ranked.selectExpr("parent_id AS large_id", "child_id")
    return (
        skew_join(small_members, candidates, "small_id")
        .join(large_members, ["large_id", "child_id"])
        .groupBy("small_id", "large_id", "sizes")
        .agg(expr("count(*) / (sizes - count(*)) AS similarity"))
        .where(f"similarity >= {threshold}D")
        .selectExpr(
            "least(small_id, large_id) AS parent_a",
            "greatest(small_id, large_id) AS parent_b",
            "similarity",
        )
    )
