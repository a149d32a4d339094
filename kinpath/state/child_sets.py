"""State store for each parent's set of children."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinpath.operators.child_sets import explode_child_sets
from kinpath.operators.joins import skew_join
from kinpath.state.keyed import KeyedTable
from kinpath.state.snapshots import part_id_sql, part_count_sql
from kinpath.storage.retention import ExpiredFolder, apply_retention

# Approximate maximum number of members in each published part of a set.
MEMBERS_PER_PART = 1000

_MEMBERSHIP_SCHEMA = (
    "parent_id STRING, child_id STRING, seq BIGINT, is_member BOOLEAN, delta INT"
)
_SIZE_SCHEMA = """parent_id STRING, child_count BIGINT, parts BIGINT, is_altered BOOLEAN,
                  is_dealt_anew BOOLEAN"""


class ChildSetStore:
    """Stores one row per parent-child pair, plus one ``sizes`` row per set referenced by a batch.

    A batch upserts only the pairs it references and updates sizes incrementally, so adding a child
    costs the same regardless of set size. Publishing is also incremental: each set is
    hash-partitioned by child id into a number of ``parts`` that doubles as the set grows and never
    decreases. The full set is the union of the latest published version of each part.
    """

    def __init__(
        self, spark: SparkSession, path: str, part_members: int = MEMBERS_PER_PART
    ) -> None:
        self._spark = spark
        self._part_members = part_members
        self.memberships = KeyedTable(
            spark, f"{path}/memberships", _MEMBERSHIP_SCHEMA, ["parent_id", "child_id"]
        )
        self.sizes = KeyedTable(spark, f"{path}/set_sizes", _SIZE_SCHEMA, ["parent_id"])

    def apply(self, batch_id: int, transitions: DataFrame, order_by: str) -> DataFrame:
        """Merge additions and removals, and return the sizes of the new and changed sets."""
        incoming = _transitions_to_memberships(transitions, order_by)
        merged = self._merge(
            batch_id, incoming, self.memberships.near(incoming, batch_id)
        )
        return self._resize(batch_id, merged, self.sizes.near(incoming, batch_id))

    def apply_and_list(
        self, batch_id: int, transitions: DataFrame, order_by: str
    ) -> DataFrame:
        """Like ``apply``, but return ``parent_id, part, child_count, children`` for changed parts.

        The affected parts are fetched once and used for both the merge and the result.
        """
        incoming = _transitions_to_memberships(transitions, order_by)
        old_sizes = self.sizes.fetch(incoming, batch_id)
        existing = self.memberships.fetch(
            lambda: self._parts_at_stake(incoming, old_sizes), batch_id
        )
        merged = self._merge(batch_id, incoming, existing)
        return _build_changed_parts(
            existing, merged, self._resize(batch_id, merged, old_sizes)
        )

    def read(self) -> DataFrame:
        """Return one ``parent_id, child_id, child_count`` row per member and per emptied set."""
        sizes = self.sizes.read().select("parent_id", "child_count")
        return explode_child_sets(
            self.memberships.read(), sizes, like=self.memberships.versions()
        )

    def retain(self, min_batch_id: int) -> list[ExpiredFolder]:
        return apply_retention(self._spark, min_batch_id, self.memberships, self.sizes)

    def _merge(
        self, batch_id: int, incoming: DataFrame, existing: DataFrame
    ) -> DataFrame:
        newer = self.memberships.newer_than(existing, incoming, "seq")
        delta = expr("int(is_member) - int(stored.is_member <=> true)")
        return self.memberships.upsert(batch_id, newer.withColumn("delta", delta))

    def _resize(
        self, batch_id: int, merged: DataFrame, old_sizes: DataFrame
    ) -> DataFrame:
        new_sizes = self._grown(merged.select("parent_id", "delta"), old_sizes)
        return self.sizes.upsert(batch_id, new_sizes).where("is_altered")

    def _grown(self, deltas: DataFrame, old_sizes: DataFrame) -> DataFrame:
        """Compute the updated ``sizes`` rows for the sets in ``deltas``."""
        return (
            deltas.unionByName(old_sizes, allowMissingColumns=True)
            .groupBy("parent_id")
            .agg(
                expr(
                    "coalesce(max_by(child_count, batch_id), 0) + sum(delta) AS child_count"
                ),
                expr("max(parts) AS old_parts"),
                expr("any(delta != 0) OR max(parts) IS NULL AS is_altered"),
            )
            .where("child_count IS NOT NULL")
            .selectExpr(
                "*",
                f"greatest(old_parts, {part_count_sql('child_count', self._part_members)}) AS parts",
                "NOT parts <=> old_parts AS is_dealt_anew",
            )
        )

    def _parts_at_stake(self, incoming: DataFrame, old_sizes: DataFrame) -> DataFrame:
        """Return each incoming pair's part, or the whole set if it may need repartitioning."""
        max_sizes = self._grown(
            incoming.selectExpr("parent_id", "int(is_member) AS delta"), old_sizes
        )
        part_counts = max_sizes.selectExpr(
            "parent_id", "IF(is_dealt_anew, 1, parts) AS parts"
        )
        pairs = skew_join(incoming, part_counts, "parent_id")
        return pairs.selectExpr(
            "parent_id", f"{part_id_sql('child_id', 'parts')} AS part", "parts"
        )


def _transitions_to_memberships(transitions: DataFrame, order_by: str) -> DataFrame:
    return transitions.selectExpr(
        "parent_id", "child_id", f"{order_by} AS seq", "is_add AS is_member"
    )


def _build_changed_parts(
    existing: DataFrame, merged: DataFrame, sizes: DataFrame
) -> DataFrame:
    versions = existing.drop("delta").unionByName(merged, allowMissingColumns=True)
    pairs = versions.groupBy("parent_id", "child_id").agg(
        expr("max_by(is_member, seq) AS is_member"), expr("any(delta != 0) AS is_news")
    )
    pairs_with_part = skew_join(pairs, sizes, "parent_id", like=versions).withColumn(
        "part", expr(part_id_sql("child_id", "parts"))
    )
    repartitioned_parts = sizes.where("is_dealt_anew").selectExpr(
        "parent_id",
        "child_count",
        "explode(sequence(0L, parts - 1)) AS part",
        "true AS is_news",
    )
    return (
        pairs_with_part.unionByName(repartitioned_parts, allowMissingColumns=True)
        .groupBy("parent_id", "part", "child_count")
        .agg(
            expr("sort_array(collect_list(IF(is_member, child_id, NULL))) AS children"),
            expr("any(is_news) AS is_news"),
        )
        .where("is_news")
        .drop("is_news")
    )
