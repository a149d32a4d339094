"""Tests for near-duplicate grouping against an all-pairs reference, and for MinHash error rates."""

import random
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from kinpath.llm import tiles
from kinpath.llm.minhash import MinHash
from kinpath.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    make_templated_texts,
    make_documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, collect_sorted_rows


def brute_force_groups(texts: list[str], shingle_size: int) -> dict[int, int]:
    sets = [
        set(zip(*(text.split()[n:] for n in range(shingle_size)))) for text in texts
    ]
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if 5 * len(sets[left] & sets[right]) >= 4 * len(sets[left] | sets[right]):
            low, high = sorted((groups[left], groups[right]))
            groups = [low if group == high else group for group in groups]
    return dict(enumerate(groups))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def test_groups_dense_clusters_chains_and_borderline_pairs(spark, either_size):
    rng = random.Random(3)
    cluster = [
        apply_random_edits(make_text(1), rng.randint(0, 7), rng) for _ in range(150)
    ]
    variants = [apply_random_edits(text, 2, rng) for text in cluster[:60]]
    chain = [make_text(2)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 4, rng))
    texts = (
        cluster
        + variants
        + chain
        + ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    )
    rng.shuffle(texts)
    groups = near_duplicate_groups(
        make_documents(spark, texts), MinHash(2), block_nodes=16
    )
    assert collect_as_dict(groups, "doc_id", "component_id") == brute_force_groups(
        texts, 2
    )


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    template = make_text(1)
    avg_candidates = []
    texts = [f"{template} {make_text(n, 2)}" for n in range(100, 400)]
    texts += [
        apply_random_edits(text, n_edits, rng) for n_edits, text in enumerate(texts[:8])
    ]
    links_in_tiles = tiles._links_in_tiles

    def links_in_tiles_spy(assignments, *args):
        avg_candidates.append(
            assignments.selectExpr("inline(places)")
            .selectExpr("avg(partners)")
            .first()[0]
        )
        return links_in_tiles(assignments, *args)

    monkeypatch.setattr(tiles, "_links_in_tiles", links_in_tiles_spy)
    groups = near_duplicate_groups(
        make_documents(spark, texts), MinHash(2), block_nodes=1
    )
    assert collect_as_dict(groups, "doc_id", "component_id") == brute_force_groups(
        texts, 2
    )
    # About a hundred documents share each of the template's buckets.
    assert len(avg_candidates) == 2 and max(avg_candidates) < 10


def test_groups_templated_texts_with_shared_slot_values(spark):
    texts = make_templated_texts(700, values=9)
    expected = brute_force_groups(texts, 2)
    assert 100 < len(set(expected.values())) < 600
    groups = near_duplicate_groups(make_documents(spark, texts), MinHash(2))
    assert collect_as_dict(groups, "doc_id", "component_id") == expected


def test_oversized_buckets_fall_back_to_prefix_buckets(spark, monkeypatch):
    texts = make_templated_texts(200, values=9)
    results = []
    prefix_buckets = tiles.prefix_buckets

    def prefix_buckets_spy(*args):
        results.append(prefix_buckets(*args))
        return results[-1]

    monkeypatch.setattr(tiles, "prefix_buckets", prefix_buckets_spy)
    # Treat every bucket as oversized so that no link comes from an LSH band's tiles instead.
    monkeypatch.setattr(tiles, "_IS_THRONGED", "true")
    groups = near_duplicate_groups(
        make_documents(spark, texts), MinHash(2), block_nodes=16
    )
    expected = brute_force_groups(texts, 2)
    assert len(set(expected.values())) < 190 and results[0] is not None
    assert collect_as_dict(groups, "doc_id", "component_id") == expected


def test_batched_similarity_matches_pairwise_similarity():
    rng, minhash = random.Random(7), MinHash(2)
    texts = [
        apply_random_edits(make_text(n % 3, 5 + 40 * (n % 3)), n % 9, rng)
        for n in range(200)
    ] + ["alone"]
    sets = minhash.shingle_sets(pa.array(texts))
    pairs = list(combinations(range(201), 2))
    expected = [
        [left, right]
        for left, right in pairs
        if minhash.similar(sets[left], sets[right])
    ]
    assert minhash.similar_pairs(sets, np.array(pairs)).tolist() == expected
    assert minhash.similar_pairs(sets[-2:], np.array([[0, 1]])).tolist() == []


def test_keeps_one_row_per_duplicate_group(spark):
    text = make_text(1, 20)
    long_text = make_text(2, 4000)
    expected = [
        (2, text),
        (2, make_text(3)),
        (5, long_text),
        (None, make_text(4)),
        (8, None),
        (9, ""),
        (10, ""),
    ]
    duplicates = [
        (2, text),
        (3, text.swapcase().replace("É", "é")),
        (None, text),
        (6, f"{long_text} End."),
    ]
    documents = with_conflicting_columns(make_documents(spark, duplicates + expected))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("threshold, miss", [(0.8, 1e-6), (0.5, 1e-3), (0.95, 1e-9)])
def test_false_negative_rate_at_threshold_is_within_bound(threshold, miss):
    minhash = MinHash(threshold=threshold, miss_probability=miss)
    p_no_band_match = (1 - threshold**minhash.band_rows) ** minhash.bands
    p_pruned = sum(
        comb(n_hashes, matches)
        * threshold**matches
        * (1 - threshold) ** (n_hashes - matches)
        for n_hashes, min_matches in minhash.least_matches.items()
        for matches in range(min_matches)
    )
    assert 0 < p_pruned and p_no_band_match + p_pruned <= miss


@pytest.mark.parametrize("shared, survivors", [(80, 300), (45, 0)])
def test_signature_agreement_is_consistent_with_independent_hashes(shared, survivors):
    minhash = MinHash(shingle_words=1)
    n_unique = (100 - shared) // 2
    vocabularies = [[f"{pair}-{n}" for n in range(100)] for pair in range(300)]
    texts = [
        " ".join(part)
        for words in vocabularies
        for part in (words[: shared + n_unique], words[n_unique:])
    ]
    signatures = np.array(
        [minhash.signature(s) for s in minhash.shingle_sets(pa.array(texts))]
    )
    agreement = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(shared / 100, abs=0.01)
    assert agreement.var() < 1.3 * shared * (100 - shared) / 100**2 / minhash.hashes
    assert (
        len(minhash.plausible(signatures, np.arange(600).reshape(-1, 2))) == survivors
    )
