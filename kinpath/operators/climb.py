"""Traverse parent pointers to the top of every tree in a logarithmic number of passes.

A *link* is a row ``id, up`` plus value columns. ``up`` references another link, or is null for a
top-level node. Each pass joins a link to the one it references, folds their values and adopts that
link's pointer, multiplying the distance covered (pointer jumping; Wyllie, 1979). Leaves, the links
that nothing references, are pruned before each pass. In a hierarchy with high fan-out most links
are leaves, including the many children of a hot parent. They take part in only one final join, and
the passes run on progressively smaller tables.

Links may have a validity interval from ``valid_from`` to ``valid_to``, both inclusive. They then
join only where their intervals overlap, so one traversal resolves the full history of a hierarchy.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kinpath.operators.joins import (
    Span,
    find_high_churn_keys,
    is_small,
    prefilter_by_keys,
    skew_join,
    span_join,
    measure_for_broadcast,
)

# Chained broadcast joins run in one stage, so a pass over a small table covers several hops.
BROADCAST_HOPS = 7

Fold = Callable[[Sequence[str]], str]
"""Builds SQL to combine the values of consecutive links, given bottom-up and null past the top."""


def joined(parts: Sequence[str]) -> str:
    """Build SQL that concatenates arrays in top-down order."""
    return (
        f"concat({', '.join(f'coalesce({part}, array())' for part in reversed(parts))})"
    )


def summed(parts: Sequence[str]) -> str:
    return " + ".join(f"coalesce({part}, 0)" for part in parts)


def nearest(parts: Sequence[str]) -> str:
    """Build SQL for the first non-null value in bottom-up order."""
    return f"coalesce({', '.join(parts)})"


def topmost(parts: Sequence[str]) -> str:
    """Build SQL for the last non-null value in bottom-up order."""
    return nearest(parts[::-1])


def steps_to_nearest(parts: Sequence[str]) -> str:
    """Build SQL that folds ``found, steps`` structs into the nearest match and its distance."""
    found_exprs = [f"{part}.found" for part in parts]
    step_exprs = (
        f"IF({nearest(['NULL', *found_exprs[:index]])} IS NULL, {part}.steps, NULL)"
        for index, part in enumerate(parts)
    )
    return f"named_struct('found', {nearest(found_exprs)}, 'steps', {summed(list(step_exprs))})"


def greatest(parts: Sequence[str]) -> str:
    return f"greatest({', '.join(parts)})" if parts[1:] else parts[0]


def least(parts: Sequence[str]) -> str:
    return f"least({', '.join(parts)})" if parts[1:] else parts[0]


class Level(NamedTuple):
    """A materialized table of links, and whether to broadcast it in joins."""

    links: DataFrame
    broadcast: bool

    @classmethod
    def of(cls, links: DataFrame, crowded: bool, is_light: bool) -> "Level":
        return cls(links, broadcast=not crowded and is_light and is_small(links))


class PrunedLinks(NamedTuple):
    """The non-leaf (``inner``) links, and a materialized table containing at least those links.

    ``is_light`` is false if the table was measured as too large to broadcast, regardless of its
    size on disk.
    """

    inner: DataFrame
    table: DataFrame
    is_light: bool = True

    def is_crowded(self) -> bool:
        """Check whether any id has enough validity intervals to make a broadcast join slow."""
        is_temporal = bool(get_span_folds(self.inner))
        return (
            is_temporal
            and not find_high_churn_keys(self.inner, "id", "valid_from").isEmpty()
        )

    def jump(self, crowded: bool, how: str = "left") -> tuple[DataFrame, int]:
        """Run one pass; return the inner links joined to their next ancestors and the hop count."""
        level = Level.of(self.table, crowded, self.is_light)
        hops = BROADCAST_HOPS if level.broadcast else 1
        return join_levels(self.inner, [level] * hops, how), hops


def prune_leaves(
    links: DataFrame, is_light: bool = True, *, leafy: bool = False
) -> PrunedLinks:
    """Filter the unreferenced (leaf) links out of a materialized table.

    Set ``leafy`` when most links are leaves, so they are prefiltered before any shuffle.
    """
    can_broadcast = is_light and is_small(links)
    if parent_flag_columns(links):
        inner = links = links.where("is_parent").drop("is_parent")
    else:
        parents = links.selectExpr("up AS id")
        candidates = prefilter_by_keys(links, parents, ["id"]) if leafy else links
        inner = candidates.join(
            F.broadcast(parents) if can_broadcast else parents.distinct(),
            "id",
            "left_semi",
        )
    if can_broadcast:
        return PrunedLinks(inner, links)
    inner, metrics = measure_for_broadcast(inner)
    return PrunedLinks(inner, inner, metrics["is_light"])


def parent_flag_columns(df: DataFrame) -> list[str]:
    """Return ``["is_parent"]`` if ``df`` has that column, otherwise an empty list."""
    return [column for column in df.columns if column == "is_parent"]


def fold_ancestors(
    links: DataFrame, folds: Mapping[str, Fold], *, few_spans: bool = False
) -> DataFrame:
    """Fold the columns in ``folds`` along the path from each link to its top-level node.

    ``up`` is replaced by ``reached``, which is false on or below a cycle, and ``depth``, the number
    of steps to the top-level node. Folded values and depths are undefined if ``reached`` is false.
    Other columns are preserved, except ``is_parent``, which flags the links that may be referenced.
    Set ``few_spans`` to skip the high-churn check when no id has many validity intervals.
    """
    materialized, metrics = measure_for_broadcast(links)
    initial_links = materialized.withColumn("depth", expr("IF(up IS NULL, 0L, 1L)"))
    folds = {**folds, **get_span_folds(links), "depth": summed}
    fold_input = initial_links.selectExpr(
        "id", "up", *folds, *parent_flag_columns(links)
    )
    pruned = prune_leaves(fold_input, metrics["is_light"], leafy=True)
    has_high_churn = not few_spans and pruned.is_crowded()

    levels, jump_distance = [], 1
    while True:
        paths, hops = pruned.jump(has_high_churn)
        table, metrics = measure_for_broadcast(
            paths.selectExpr("id_0 AS id", *build_fold_exprs(folds, hops)),
            unfinished="count(up)",
            deepest="coalesce(max(IF(up IS NULL, depth, NULL)), -1)",
        )
        levels.append(Level.of(table, has_high_churn, metrics["is_light"]))
        jump_distance *= hops + 1
        # Depths are contiguous. If no link resolves at the maximum depth this pass covers, none is
        # deeper, and any unresolved links are on or below a cycle.
        if not metrics["unfinished"] or metrics["deepest"] < jump_distance - 1:
            break
        pruned = prune_leaves(table, metrics["is_light"])

    upper_levels = _merge_levels(levels, folds, has_high_churn)
    keep_cols = [
        f"{c}_0 AS {c}" for c in links.columns if c not in ("up", "is_parent", *folds)
    ]
    resolved = join_levels(initial_links, upper_levels).selectExpr(
        *keep_cols, *build_fold_exprs(folds, len(upper_levels))
    )
    return resolved.withColumn("reached", expr("up IS NULL")).drop("up")


def _merge_levels(
    levels: list[Level], folds: Mapping[str, Fold], crowded: bool
) -> list[Level]:
    """Merge levels so that at most one needs a shuffle on the path from any link to the top."""
    upper_levels: list[Level] = []
    for level in reversed(levels):
        if all(upper.broadcast for upper in upper_levels):
            upper_levels.insert(0, level)
        else:
            merged = join_levels(level.links, upper_levels).selectExpr(
                "id_0 AS id", *build_fold_exprs(folds, len(upper_levels))
            )
            table, metrics = measure_for_broadcast(merged)
            upper_levels = [Level.of(table, crowded, metrics["is_light"])]
    return upper_levels


def get_span_folds(links: DataFrame) -> dict[str, Fold]:
    """Return the folds that intersect validity intervals, or no folds for non-temporal links."""
    return (
        {"valid_from": greatest, "valid_to": least}
        if "valid_from" in links.columns
        else {}
    )


def join_levels(
    links: DataFrame, levels: Sequence[Level], how: str = "left"
) -> DataFrame:
    """Join each link through ``levels``, suffixing the columns of step ``n`` with ``_n`` from 0."""
    is_temporal = bool(get_span_folds(links))
    paths = _add_step_suffix(links, 0)
    for step, level in enumerate(levels, start=1):
        ancestors = _add_step_suffix(level.links, step)
        join_key = f"up_{step - 1}"
        path_span = Span(
            greatest(get_step_columns("valid_from", step - 1)),
            least(get_step_columns("valid_to", step - 1)),
        )
        step_span = Span(f"valid_from_{step}", f"valid_to_{step}")
        if level.broadcast:
            condition = f"{join_key} = id_{step} AND {path_span.overlaps(step_span) if is_temporal else 'true'}"
            paths = paths.join(F.broadcast(ancestors), expr(condition), how)
        else:
            # Hint a sort-merge join; otherwise Spark would pick the strategy from the file size.
            ancestors = ancestors.withColumnRenamed(f"id_{step}", join_key).hint(
                "merge"
            )
            if is_temporal:
                paths = span_join(paths, path_span, ancestors, step_span, join_key, how)
            else:
                paths = skew_join(paths, ancestors, join_key, how)
    return paths


def _add_step_suffix(links: DataFrame, step: int) -> DataFrame:
    return links.toDF(*(f"{column}_{step}" for column in links.columns))


def get_step_columns(column: str, hops: int) -> list[str]:
    """Return the suffixed names that ``join_levels`` produces for a column, bottom-up."""
    return [f"{column}_{step}" for step in range(hops + 1)]


def build_fold_exprs(folds: Mapping[str, Fold], hops: int) -> list[str]:
    """Build SQL that reduces the output of ``join_levels`` to ``up`` and the folded values."""
    exprs = (
        f"{fold(get_step_columns(column, hops))} AS {column}"
        for column, fold in folds.items()
    )
    return [f"up_{hops} AS up", *exprs]
