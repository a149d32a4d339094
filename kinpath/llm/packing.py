"""Bin packing of document pieces into as few training sequences as possible, without splitting.

Pieces are hash-partitioned into shards of bounded size, so each shard follows the length
distribution of the corpus. Each shard is optimised by an island-model genetic algorithm, with one
Spark group per island. After each epoch, a shuffle migrates every island's best packing to the
next island in a ring topology.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from kinpath.llm.columns import unpack_rows
from kinpath.llm.grouping_ga import Island
from kinpath.storage.scratch import materialize, materialize_with_metrics

_PACKING_SCHEMA = "shard BIGINT, island BIGINT, lengths ARRAY<INT>, fitness ARRAY<BIGINT>, packing ARRAY<INT>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings for each shard. ``population`` and ``children`` are per island and epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 50
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Only ``length`` is used; a value that is null or outside 1 to ``capacity`` raises ``ValueError``.
    Duplicate rows are packed as separate pieces. Sequence ids are arbitrary, but the packing is
    deterministic for the same files read with the same settings.
    """
    indexed_pieces, metrics = materialize_with_metrics(
        pieces.select(
            monotonically_increasing_id().alias("number"),
            "length",
            struct("*").alias("row"),
        ),
        short=f"count_if(length < {capacity})",
        unfit=f"count(*) - count_if(length >= 1 AND length <= {capacity})",
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces do not have a length from 1 to {capacity}"
        )
    n_shards = max(1, ceil(metrics["short"] / config.shard_pieces))
    shards = materialize(
        indexed_pieces.where(col("length") < capacity)
        .groupBy(expr(f"pmod(xxhash64(number), {n_shards}) AS shard"))
        .agg(
            expr(
                "sort_array(collect_list(struct(int(length) length, number)), false) items"
            )
        )
    )
    best_packings = _find_best_packings(shards, n_shards, capacity, config)
    placed_pieces = indexed_pieces.join(
        _compute_placements(shards.join(best_packings, "shard")), "number", "left"
    )
    # A sequence takes the id of its first piece. A full-length piece forms its own sequence.
    columns = {
        "sequence_id": coalesce("first", "number"),
        "offset": zeroifnull("offset"),
    }
    return unpack_rows(placed_pieces, columns)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build ``sequence_id, ids, doc_ids, offsets`` from packed pieces with an ``ids`` column."""
    sequences = packed_pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _find_best_packings(
    shards: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    # Packings are small but compute-heavy, so Spark must not size the tasks by data volume.
    shuffle_partitions = int(
        shards.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = min(shuffle_partitions, n_shards * config.islands)
    packings = shards.selectExpr(
        "shard",
        f"explode(sequence(0L, {config.islands - 1})) island",
        "items.length lengths",
    )
    for epoch in range(config.epochs):
        islands = packings.repartition(n_tasks, "shard", "island").groupBy(
            "shard", "island"
        )
        packings = islands.applyInArrow(
            _make_epoch_fn(epoch, capacity, config), _PACKING_SCHEMA
        )
    return packings.groupBy("shard").agg(
        expr("max(struct(fitness, packing)).packing AS packing")
    )


def _make_epoch_fn(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    def evolve_island(rows: pa.Table) -> pa.Table:
        shard_id = rows["shard"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = rows["lengths"][0].values.to_numpy()
        island = Island(lengths, capacity, [config.seed, shard_id, island_id, epoch])
        if epoch:
            # Sort the population so that a retried task produces the same packings.
            population = sorted(
                (row.values.to_numpy() for row in rows["packing"]), key=bytes
            )
        else:
            population = island.first_population(config.population)
        population = island.evolve(population, config.population, config.children)
        target_islands = [island_id] * len(population) + [
            (island_id + 1) % config.islands
        ]
        population.append(population[0])
        return pa.table(
            {
                "shard": [shard_id] * len(target_islands),
                "island": target_islands,
                "lengths": [lengths] * len(target_islands),
                "fitness": [list(island.fitness(packing)) for packing in population],
                "packing": population,
            }
        )

    return evolve_island


def _compute_placements(packed_shards: DataFrame) -> DataFrame:
    """Return each piece's ``number``, the ``first`` piece in its sequence and its ``offset``."""
    pieces = packed_shards.selectExpr("shard", "inline(arrays_zip(items, packing))")
    sequence_window = Window.partitionBy("shard", "packing").orderBy("number")
    return pieces.select("shard", "packing", "items.*").select(
        "number",
        first("number").over(sequence_window).alias("first"),
        (F.sum("length").over(sequence_window) - col("length")).alias("offset"),
    )
