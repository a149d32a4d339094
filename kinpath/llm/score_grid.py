"""Tiled computation of exact integer inner products between anchors and all rows.

Anchors and rows are each partitioned into bounded-size blocks, and each task scores one anchor
block against one row block. Nothing is broadcast or collected, so both sides can be any size.
Blocks are hash-partitioned by id, so frequent labels or vectors do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kinpath.operators.hot_keys import MAX_TASKS
from kinpath.settings import Setting

# Approximate limit on the total number of vector components per block.
BLOCK_COMPONENTS = Setting("spark.kinpath.llm.blockComponents", 1 << 22)

_SCORES_PER_CHUNK = 1 << 21
_MIN_BLOCK_ROWS = 2048
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class Block:
    """Rows from one side of a tile, sorted by ``ids``.

    ``labels`` are dictionary codes shared by both blocks of the tile. ``vectors`` hold integer
    values, zero-padded to a common length. ``table`` holds the non-vector columns.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    table: pa.Table

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: np.ndarray) -> Block:
        return Block(
            self.ids[rows], self.labels[rows], self.vectors[rows], self.table.take(rows)
        )


Combiner = Callable[[Block, Block], Iterator[pa.Table]]
"""A function that reduces a tile's anchor and row blocks to a small set of candidate results."""


class ScoreGrid(NamedTuple):
    """The number of blocks that the anchors and the rows are partitioned into."""

    anchor_blocks: int
    row_blocks: int

    @classmethod
    def sized_for(
        cls, df: DataFrame, anchors: int, rows: int, dimensions: int
    ) -> ScoreGrid:
        """Choose the fewest blocks that each fit in a task, or more to avoid idle cores."""
        spark = df.sparkSession
        rows_per_block = max(1, BLOCK_COMPONENTS.get(spark) // max(1, dimensions))
        anchor_blocks = max(1, ceil(anchors / rows_per_block))
        blocks_for_parallelism = ceil(
            spark.sparkContext.defaultParallelism / anchor_blocks
        )
        target_row_blocks = min(blocks_for_parallelism, rows // _MIN_BLOCK_ROWS)
        return cls(
            anchor_blocks, max(1, ceil(rows / rows_per_block), target_row_blocks)
        )

    def scan(
        self,
        anchors: DataFrame,
        rows: DataFrame,
        scale: int,
        combine: Combiner,
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``combine`` to every tile. Both inputs must have ``id, label, vector`` columns."""

        def combine_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            results = (
                combine(*_build_blocks(left, right, scale))
                if len(left) and len(right)
                else ()
            )
            return pa.concat_tables(
                [schema.empty_table(), *(result.cast(schema) for result in results)]
            )

        def hash_block_sql(n_blocks: int) -> str:
            return f"pmod(xxhash64(id), {n_blocks})"

        def all_blocks_sql(n_blocks: int) -> str:
            return f"explode(sequence(0L, {n_blocks - 1}))"

        left = self._dealt(
            anchors, hash_block_sql(self.anchor_blocks), all_blocks_sql(self.row_blocks)
        )
        right = self._dealt(
            rows, all_blocks_sql(self.anchor_blocks), hash_block_sql(self.row_blocks)
        )
        tiles = left.groupBy("task", "tile").cogroup(right.groupBy("task", "tile"))
        return tiles.applyInArrow(combine_tile, from_arrow_schema(schema))

    def _dealt(self, df: DataFrame, anchor_block: str, row_block: str) -> DataFrame:
        """Repartition explicitly by tile id, since AQE would coalesce tiles based on byte size."""
        n_tasks = min(MAX_TASKS, self.anchor_blocks * self.row_blocks)
        with_blocks = df.selectExpr(
            "*", f"{anchor_block} AS across", f"{row_block} AS down"
        )
        with_tile = with_blocks.selectExpr(
            *df.columns, f"across * {self.row_blocks} + down AS tile"
        )
        with_task = with_tile.selectExpr("*", f"int(tile % {n_tasks}) AS task")
        return with_task.repartitionById(n_tasks, "task")


def _build_blocks(anchors: pa.Table, rows: pa.Table, scale: int) -> tuple[Block, Block]:
    anchors, rows = anchors.sort_by("id"), rows.sort_by("id")
    combined = pa.concat_tables(
        [side.select(["id", "label", "vector"]) for side in (anchors, rows)],
        promote_options="default",
    )
    labels = combined["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    lengths = pc.list_value_length(combined["vector"]).to_numpy()
    vectors = np.zeros((len(combined), max(1, lengths.max())))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = pc.list_flatten(
        combined["vector"]
    )
    clip_limit = np.finfo(np.float64).max / (2 * scale)
    np.floor(vectors.clip(-clip_limit, clip_limit, out=vectors) * scale, out=vectors)
    columns = (combined["id"].to_numpy(), labels, vectors)
    n_anchors = len(anchors)
    return (
        Block(
            *(column[:n_anchors] for column in columns), anchors.drop_columns("vector")
        ),
        Block(*(column[n_anchors:] for column in columns), rows.drop_columns("vector")),
    )


def limit_duplicates(rows: Block, k: int) -> Block:
    """Keep the ``k`` rows with the smallest ids for each distinct label and vector.

    Duplicates tie for every anchor and ties are broken by id, so the rest cannot reach the top k.
    """
    keys = np.column_stack([rows.labels, rows.vectors])
    _, group_ids = np.unique(
        keys.view(f"V{keys[0].nbytes}").ravel(), return_inverse=True
    )
    return rows[np.sort(top_k_per_group(group_ids, np.zeros_like(group_ids), k))]


def top_k_per_group(group_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores per group, breaking ties by lowest index."""
    order = np.lexsort((~scores, group_ids))
    sorted_groups = group_ids[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]


def score_in_chunks(
    anchors: Block, rows: Block
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of anchor indices with their scores against all ``rows``.

    Floating-point arithmetic is exact as long as every sum fits in the mantissa. The few vectors
    whose norms are too large are multiplied as Python integers, with scores clamped to int64.
    """
    with np.errstate(over="ignore"):
        anchor_sq_norms, row_sq_norms = (
            np.square(b.vectors).sum(axis=1) for b in (anchors, rows)
        )
    fits_float32 = max(anchor_sq_norms.max(), row_sq_norms.max()) < 2**23
    dtype = np.float32 if fits_float32 else np.float64
    is_large_anchor = anchor_sq_norms >= 2**52
    is_large_row = row_sq_norms >= 2**52
    left = (anchors.vectors * ~is_large_anchor[:, None]).astype(dtype)
    right = (rows.vectors * ~is_large_row[:, None]).astype(dtype).T

    n_chunks = ceil(len(anchors) * len(rows) / _SCORES_PER_CHUNK)
    for indices in np.array_split(np.arange(len(anchors)), min(n_chunks, len(anchors))):
        scores = (left[indices] @ right).astype(np.int64)
        vectors = anchors.vectors[indices]
        is_large = is_large_anchor[indices]
        if is_large_row.any():
            scores[:, is_large_row] = _saturating_matmul(
                vectors, rows.vectors[is_large_row]
            )
        if is_large.any():
            scores[is_large] = _saturating_matmul(vectors[is_large], rows.vectors)
        yield indices, scores


def _saturating_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    to_int = np.frompyfunc(int, 1, 1)
    return (
        (to_int(left) @ to_int(right).T)
        .clip(_INT64_INFO.min, _INT64_INFO.max)
        .astype(np.int64)
    )
