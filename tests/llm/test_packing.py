"""Tests that packing places each token exactly once and that the genetic search beats best fit."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinpath.llm.grouping_ga import Island
from kinpath.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from kinpath.llm.queries import PACKING_TOKENIZER, packed_documents
from kinpath.llm.sources import DOCUMENTS, resolve_vocabulary_file
from kinpath.llm.tokens import ID_TYPE, TextEncoder, tokenize_pieces
from tests.llm.support import make_documents, make_text, with_conflicting_columns
from tests.support import make_table

EDGE_CASE_FRAGMENTS = [
    *"aZé9.,'s \n\x0b\x01\x1c\u00a0\u030cΣ<🌳",
    "<|endoftext|>",
    "'ll",
]


def sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def make_triplet_lengths(n_bins: int, seed: int = 0) -> list[int]:
    """Return lengths that exactly fill ``n_bins`` bins of capacity 1,000, three per bin.

    The lengths are chosen to be a hard case for best fit.
    """
    rng, lengths = random.Random(seed), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return sorted(lengths, reverse=True)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = resolve_vocabulary_file(name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected

    assert_ids_match()


@pytest.mark.parametrize(
    "tables", ["sample_tables", "odd_corpus_tables", "empty_corpus_tables"]
)
def test_packs_every_piece_exactly_once(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file(PACKING_TOKENIZER)))
    expected = []
    for row in DOCUMENTS.load(spark, data_dir).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        for start in range(0, len(ids), 2048):
            piece = np.array(ids[start : start + 2048], ID_TYPE)
            expected.append(
                (row.doc_id, start // 2048, start, len(piece), zlib.crc32(piece))
            )
    pieces = packed_documents(spark, data_dir).collect()
    assert sorted((piece[:5] for piece in pieces), key=repr) == sorted(
        expected, key=repr
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths, default=0) <= 2048 and len(lengths) <= sum(lengths) // 2048 + 2


def test_assembled_sequences_contain_pieces_at_their_offsets(spark):
    documents = with_conflicting_columns(
        make_documents(spark, [make_text(n, n % 7) for n in range(90)])
    )
    pieces = tokenize_pieces(
        documents, resolve_vocabulary_file(PACKING_TOKENIZER), max_length=100
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces), 100, EvolutionConfig(shard_pieces=30)
    )
    packed_rows = packed.collect()
    sequences = dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        sequence_lengths(packed_rows)
    )
    for piece in packed_rows:
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_genetic_search_uses_fewer_sequences_than_best_fit(spark):
    lengths = make_triplet_lengths(60)
    (best_fit,) = Island(np.array(lengths), 1000, [0]).first_population(1)
    pieces = make_table(spark, [(length,) for length in lengths], "length INT")
    packed_lengths = sequence_lengths(pack_pieces(pieces, 1000).collect())
    assert (
        max(packed_lengths) <= 1000
        and len(packed_lengths) <= 63
        and best_fit.max() + 1 >= 67
    )
    with pytest.raises(ValueError, match="length"):
        pack_pieces(pieces, 400)


def test_crossover_inherits_a_whole_bin_and_packs_every_item_once():
    lengths = np.array(make_triplet_lengths(20))
    island = Island(lengths, 1000, [1])
    receiver, *_, donor = island.first_population(9)

    def get_bins(packing):
        return {
            tuple(np.flatnonzero(packing == bin_id))
            for bin_id in range(packing.max() + 1)
        }

    children = [get_bins(island.crossover(receiver, donor)) for _ in range(20)]
    assert (
        sum(bool(child & get_bins(donor) - get_bins(receiver)) for child in children)
        >= 15
    )
    for child in children:
        assert sorted(item for items in child for item in items) == list(range(60))
        assert all(0 < lengths[list(items)].sum() <= 1000 for items in child)


def optimal_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum bin count by trying each item in every feasible bin and in a new bin."""
    if not lengths:
        return len(loads)
    length, *rest = lengths
    feasible_bins = (n for n, load in enumerate(loads) if load + length <= capacity)
    next_states = [
        (*loads[:n], loads[n] + length, *loads[n + 1 :]) for n in feasible_bins
    ]
    return min(
        optimal_bin_count(rest, capacity, state)
        for state in [*next_states, (*loads, length)]
    )


def test_small_instances_reach_the_exhaustive_optimum():
    rng = random.Random(5)
    config = EvolutionConfig()
    n_improved = 0
    instances = [
        sorted(rng.choices(range(150, 650), k=9), reverse=True) for _ in range(30)
    ]
    for lengths in instances + [make_triplet_lengths(3, seed) for seed in range(10)]:
        island = Island(np.array(lengths), 1000, [0])
        initial = island.first_population(config.population)
        best = island.evolve(
            initial, config.population, config.epochs * config.children
        )[0]
        assert np.bincount(best, lengths).max() <= 1000
        assert best.max() + 1 == optimal_bin_count(lengths, 1000)
        n_improved += best.max() < initial[0].max()
    assert n_improved >= 5


def test_packs_all_pieces_of_equal_length(spark):
    pieces = make_table(spark, [(300,)] * 31 + [(1000,)] * 2, "length INT")
    packed_lengths = sequence_lengths(pack_pieces(pieces, 1000).collect())
    assert sorted(packed_lengths) == [300, *[900] * 10, 1000, 1000]
