"""Exact set membership using a Bloom filter cascade (Larisch et al., IEEE S&P 2017).

Filters are built by aggregation and probed by column expressions, so no Python runs on executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    xxhash64,
)

from kinpath.storage.scratch import materialize_with_metrics, scratch_scope

# A filter with n probes has a false positive rate of 1 in 2**n and uses 1.44 n bits per key.
_MIN_PROBES = 7
_MAX_PROBES = 30


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, using ``probes`` hash functions per key."""

    words: tuple[int, ...]
    probes: int
    seed: int

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, probes: int, seed: int) -> BloomFilter:
        """Build a filter from the ``key`` column of ``keys``, sized for ``n_keys`` values."""
        words = [0] * ceil(n_keys * probes / log(2) / 64)
        probed = keys.select("key", explode(_probe_indices(probes)).alias("probe"))
        bits = probed.select(
            _bit_index(col("key"), col("probe"), seed, len(words)).alias("bit")
        )
        bitmask = expr("bit_or(shiftleft(1L, int(bit % 64)))")
        for word_idx, word in bits.groupBy(shiftright("bit", 6)).agg(bitmask).collect():
            words[word_idx] = word
        return cls(tuple(words), probes, seed)

    def might_contain(self, key: Column) -> Column:
        # Pass the words to the JVM in one call as a string; the optimizer constant-folds the array.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, probe, self.seed, len(self.words))
            return (
                getbit(words[shiftright(bit, 6).cast("int")], (bit % 64).cast("int"))
                == 1
            )

        return forall(_probe_indices(self.probes), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that each store the previous level's false positives, until none remain.

    The first level stores the members. The second stores the non-members in the universe that pass
    the first, the third the members that pass the second, and so on. The size is linear in the
    number of members and logarithmic in the universe size: at most about 7 bytes per member.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls, members: DataFrame, universe: DataFrame, min_probes: int = _MIN_PROBES
    ) -> BloomCascade:
        """Build a cascade for ``members`` within ``universe``. Both have a single ``key`` column."""
        levels: list[BloomFilter] = []
        with scratch_scope(members.sparkSession):
            level_keys, metrics = materialize_with_metrics(
                members.distinct(), keys="count(*)"
            )
            candidates, n_candidates = universe, universe.count()
            while n_keys := metrics["keys"]:
                # Use enough probes that the next level has no more keys than this one.
                probes = min(
                    max(ceil(log2(1 + n_candidates / n_keys)), min_probes), _MAX_PROBES
                )
                levels.append(
                    BloomFilter.of(level_keys, n_keys, probes, seed=len(levels))
                )
                matches = candidates.where(
                    levels[-1].might_contain(col("key"))
                ).distinct()
                false_positives, metrics = materialize_with_metrics(
                    matches.join(level_keys, "key", "left_anti"), keys="count(*)"
                )
                level_keys, candidates, n_candidates = (
                    false_positives,
                    level_keys,
                    n_keys,
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. The result is exact only for keys in the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def _probe_indices(probes: int) -> Column:
    return sequence(lit(1), lit(probes))


def _bit_index(key: Column, probe: Column, seed: int, n_words: int) -> Column:
    return pmod(xxhash64(lit(seed), probe, key), lit(64 * n_words))
