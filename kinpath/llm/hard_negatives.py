"""Hard negative mining: find rows with a different label that score almost as high as a positive.

Each positive of an anchor defines a *window* of scores below its own. Windows can overlap, so their
upper bounds, in descending order, are used to partition the scores into disjoint *slots*:

    upper bound 0      upper bound 1      upper bound 2      lower bound 2
          |---- slot 0 ------|---- slot 1 ------|---- slot 2 ------|

Each row falls into one slot, and only the top k rows per slot are kept, first per tile and then
globally. The negatives for window ``j`` come from merging the slots from ``j`` onward in order and
truncating at its lower bound. This bounds each tile's output, however many rows are in the windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from kinpath.llm.score_grid import (
    Block,
    ScoreGrid,
    top_k_per_group,
    limit_duplicates,
    score_in_chunks,
)
from kinpath.storage.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

_SCORE_SCHEMA = pa.schema([(name, pa.int64()) for name in ("id", "other_id", "score")])
_SLOT_SCORE_SCHEMA = _SCORE_SCHEMA.append(pa.field("slot", pa.int32()))
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class MiningRule:
    """Mining settings: the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative's score is between ``lower_percent`` and ``upper_percent`` of its positive's,
    inclusive. Scores are inner products of vectors quantized as ``floor(scale * x)``, so they are
    exact and reproducible across machines.
    """

    positives: int = 5
    negatives: int = 5
    lower_percent: int = 80
    upper_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be at least 1")
        if not 0 <= self.lower_percent <= self.upper_percent <= 100:
            raise ValueError("the percentages must be in order, from 0 to 100")


@keeps_only_result
def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rule: MiningRule = MiningRule()
) -> DataFrame:
    """Mine hard negatives for each anchor's top positives.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has columns ``vec_id, embedding, label``, and ``is_anchor`` selects the anchor
    rows. An anchor's positives are the top-scoring other rows with the same label. Each positive is
    paired with the top-scoring rows of other labels within its window, ranked from 1 by descending
    score and then ascending id. The search is exact: every anchor is scored against every row.

    Rows with a null id, label or vector, or a null or non-finite component, are ignored. Rows are
    deduplicated by id, keeping the smallest label and vector. Shorter vectors are zero-padded, and
    scores are clamped to the int64 range. A positive with an empty window, such as one with a
    negative score, produces no rows.
    """
    valid_df, metrics = materialize_with_metrics(
        _filter_valid_embeddings(embeddings, is_anchor),
        anchors="count_if(is_anchor)",
        rows="count(*)",
        dimensions="coalesce(max(size(vector)), 0)",
    )
    grid = ScoreGrid.sized_for(valid_df, **metrics)
    anchors = valid_df.where("is_anchor").drop("is_anchor")
    rows = valid_df.drop("is_anchor")

    same_label = grid.scan(
        anchors, rows, rule.scale, partial(_find_tile_positives, rule), _SCORE_SCHEMA
    )
    windows = _build_score_windows(
        _top_k_per_key(same_label, ["id"], rule.positives), rule
    )
    anchors = materialize(anchors.join(windows, "id"))

    slot_scores = grid.scan(
        anchors,
        rows,
        rule.scale,
        partial(_find_tile_negatives, rule),
        _SLOT_SCORE_SCHEMA,
    )
    return _merge_suffixes(
        anchors, _top_k_per_key(slot_scores, ["id", "slot"], rule.negatives), rule
    )


def _filter_valid_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("bigint").alias("id"),
        "label",
        col("embedding").alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = rows.where(f"id IS NOT NULL AND label IS NOT NULL AND {is_finite}")
    deduped_df = valid_df.groupBy("id").agg(
        expr("min(struct(label, vector, is_anchor)) AS row")
    )
    return deduped_df.select("id", "row.*")


def _top_k_per_key(scored_df: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Return the top ``k`` rows per key. Spark also applies the limit map-side before shuffling."""
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("score"), "other_id")
    )
    return scored_df.withColumn("place", rank).where(col("place") <= k)


def _build_score_windows(positives: DataFrame, rule: MiningRule) -> DataFrame:
    """Return ``id, windows``: each anchor's positives in rank order, with their score bounds."""
    decimal_score = "CAST(score AS DECIMAL(19))"
    window_sql = f"""struct(place, other_id AS positive_id, score AS positive_score,
                        bigint(ceil({decimal_score} * {rule.lower_percent} / 100)) AS lower,
                        bigint(floor({decimal_score} * {rule.upper_percent} / 100)) AS upper)"""
    return positives.groupBy("id").agg(
        expr(f"sort_array(collect_list({window_sql})) AS windows")
    )


def _merge_suffixes(
    anchors: DataFrame, top_per_slot: DataFrame, rule: MiningRule
) -> DataFrame:
    """Select each window's negatives by merging its own slot with all later slots.

    Slots are disjoint and in descending score order, so merging them is just concatenation.
    """
    sorted_sql = (
        "sort_array(collect_list(struct(slot, place, other_id, score))) AS winners"
    )
    suffix_sql = (
        f"slice(filter(winners, w -> w.slot >= first_slot), 1, {rule.negatives})"
    )
    negatives_sql = (
        f"posexplode(filter({suffix_sql}, w -> w.score >= lower)) AS (nth, negative)"
    )
    return (
        top_per_slot.groupBy("id")
        .agg(expr(sorted_sql))
        .join(anchors.select("id", "windows"), "id")
        .selectExpr("id", "winners", "inline(windows)")
        .withColumn("first_slot", col("place") - 1)
        .selectExpr("id", "positive_id", "positive_score", negatives_sql)
        .selectExpr(
            "id AS anchor_id",
            "positive_id",
            "nth + 1 AS rank",
            "negative.other_id AS negative_id",
            "positive_score",
            "negative.score AS negative_score",
        )
    )


def _find_tile_positives(
    rule: MiningRule, anchors: Block, rows: Block
) -> Iterator[pa.Table]:
    """Yield each anchor's top same-label rows, excluding itself. Other labels are never scored."""
    # Keep one extra candidate, since the anchor may match itself.
    k = rule.positives + 1
    rows = limit_duplicates(rows, k)
    rows_by_label = _indices_by_label(rows)
    for label, anchor_indices in _indices_by_label(anchors).items():
        if label not in rows_by_label:
            continue
        queries = anchors[anchor_indices]
        candidates = rows[rows_by_label[label]]
        kth = max(0, len(candidates) - k)
        for chunk, scores in score_in_chunks(queries, candidates):
            anchor, row = np.nonzero(scores >= np.partition(scores, kth)[:, [kth]])
            matches = np.stack(
                [queries.ids[chunk[anchor]], candidates.ids[row], scores[anchor, row]]
            )
            matches = matches[:, matches[0] != matches[1]]
            top_k = top_k_per_group(matches[0], matches[2], rule.positives)
            yield pa.table(list(matches[:, top_k]), _SCORE_SCHEMA.names)


def _indices_by_label(block: Block) -> dict[int, np.ndarray]:
    order = np.argsort(block.labels, kind="stable")
    labels, starts = np.unique(block.labels[order], return_index=True)
    return dict(zip(labels.tolist(), np.split(order, starts[1:])))


def _find_tile_negatives(
    rule: MiningRule, anchors: Block, rows: Block
) -> Iterator[pa.Table]:
    """Yield the top-scoring rows with a different label for each anchor and slot."""
    rows = limit_duplicates(rows, rule.negatives)
    lower, upper, last_slot = _get_score_bounds(anchors, rule)
    for chunk, scores in score_in_chunks(anchors, rows):
        anchor, row = np.nonzero(
            (scores <= upper[chunk, :1]) & (scores >= lower[chunk, -1:])
        )
        score, anchor = scores[anchor, row], chunk[anchor]
        n_bounds_above = sum(score <= bound[anchor] for bound in upper.T)
        slot = np.minimum(n_bounds_above - 1, last_slot[anchor])
        # Checking this slot's lower bound is enough: earlier windows never extend below it.
        is_valid = (score >= lower[anchor, slot]) & (
            anchors.labels[anchor] != rows.labels[row]
        )
        anchor, row, score, slot = (
            anchor[is_valid],
            row[is_valid],
            score[is_valid],
            slot[is_valid],
        )
        top_k = top_k_per_group(anchor * rule.positives + slot, score, rule.negatives)
        matches = [
            anchors.ids[anchor[top_k]],
            rows.ids[row[top_k]],
            score[top_k],
            slot[top_k],
        ]
        yield pa.table(matches, _SLOT_SCORE_SCHEMA.names)


def _get_score_bounds(
    anchors: Block, rule: MiningRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's lower bounds, upper bounds and last slot index.

    Bounds are padded to ``rule.positives`` entries by repeating the last value.
    """
    windows = anchors.table["windows"]
    counts = pc.list_value_length(windows).to_numpy()
    slots = np.minimum(np.arange(rule.positives), counts[:, None] - 1)
    indices = (np.cumsum(counts) - counts)[:, None] + slots
    flat = pc.list_flatten(windows)
    lower, upper = (
        pc.struct_field(flat, name).to_numpy()[indices] for name in ("lower", "upper")
    )
    return lower, upper, counts - 1
