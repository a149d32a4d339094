"""Build lineages for a hierarchy defined by foreign keys across a chain of tables.

The hierarchy has a fixed depth and no cycles, so one join per table is enough.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from kinpath.functions.ids import UNDEFINED
from kinpath.operators.joins import skew_join


class Tier(NamedTuple):
    """A table with a unique ``key``. ``prefix`` prevents id collisions with other tiers."""

    rows: DataFrame
    prefix: str
    key: str
    foreign_key: str | None = None

    def id_of(self, key: str) -> str:
        return f"concat('{self.prefix}', {key})"


def build_tier_lineages(tiers: Sequence[Tier]) -> DataFrame:
    """Return ``id, lineage`` for every row of ``tiers`` and every referenced but missing parent.

    ``tiers`` must be ordered top-down. Rows of the first tier and rows with a null foreign key are
    roots.
    """
    resolved = tiers[0].rows.selectExpr(f"{tiers[0].key} AS key", "array() AS lineage")
    tier_results = [(tiers[0], resolved)]
    undefined_lineage = f"array('{UNDEFINED}')"
    for parent_tier, tier in pairwise(tiers):
        children = tier.rows.selectExpr(
            f"{tier.key} AS child_key", f"{tier.foreign_key} AS key"
        )
        referenced_keys = children.select("key").dropna().distinct()
        missing_parents = referenced_keys.join(
            parent_tier.rows.selectExpr(f"{parent_tier.key} AS key"), "key", "left_anti"
        )
        child_lineage = f"array_append(coalesce(lineage, {undefined_lineage}), {parent_tier.id_of('key')})"
        resolved = skew_join(children, resolved, "key", "left").selectExpr(
            "child_key AS key", f"IF(key IS NULL, array(), {child_lineage}) AS lineage"
        )
        tier_results += [
            (
                parent_tier,
                missing_parents.selectExpr("key", f"{undefined_lineage} AS lineage"),
            ),
            (tier, resolved),
        ]
    lineages = (
        df.selectExpr(f"{tier.id_of('key')} AS id", "lineage")
        for tier, df in tier_results
    )
    return reduce(DataFrame.union, lineages)
