"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from millrace.llm import near_dedup, queries
from millrace.llm.components import connected_components
from millrace.llm.minhash import HASHES_PER_BATCH, MinHasher, min_required_matches
from millrace.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from millrace.llm.overlap_bound import filter_by_overlap_bound
from millrace.session import working_tables
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    generate_words,
    make_edge_case_documents,
    generate_sentence,
    words_of,
)
from tests.support import assert_rows, get_data_dir, to_rows, run_sql


def build_component_lookup(edges):
    parent = {}

    def find(node):
        while parent.get(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return find


def brute_force_clusters(rows, width):
    def get_shingles(text):
        words = words_of((text or "").encode().lower().decode())
        return {
            tuple(words[i : i + width])
            for i in range(max(1, len(words) - width + 1))
            if words
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    pairs = combinations(candidates, 2)
    find = build_component_lookup(
        (a, b) for (a, x), (b, y) in pairs if 9 * len(x & y) >= 4 * (len(x) + len(y))
    )
    return [
        (doc_id, len(shingles), find(doc_id), find(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_clusters_match_brute_force_near_threshold_and_on_edge_cases(documents):
    base = generate_words(200, "base")
    rng = random.Random(1)
    texts = [
        " ".join(replace_random_words(base, rng.randint(1, 7), seed))
        for seed in range(150)
    ]
    texts += [
        " ".join(generate_words(400, "chain")[i : i + 100]) for i in range(0, 300, 8)
    ]
    texts += [" ".join(base[:60] + generate_words(40, seed)) for seed in range(40)]
    texts += [" ".join(generate_words(103, "edge")[:size]) for size in (103, 83, 66)]
    texts += [
        "Two Words",
        "two\twords",
        "two words more",
        "Étage one",
        "étage one",
        *[generate_sentence(30, "hot")] * 150,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_documents()]
    assert_rows(
        near_duplicate_groups(documents(rows), shingle_words=4, block_size=8),
        brute_force_clusters(rows, 4),
    )


SIMILAR_CORPORA = {
    "one template": [
        generate_words(100, "template") + generate_words(18, seed)
        for seed in range(400)
    ],
    "outliers lead": [
        replace_random_words(generate_words(300, "base"), 13 if seed < 60 else 2, seed)
        for seed in range(400)
    ],
}


@pytest.mark.parametrize("crowd", SIMILAR_CORPORA)
def test_large_bucket_resolves_without_comparing_all_block_pairs(
    documents, monkeypatch, crowd
):
    rows = list(enumerate(map(" ".join, SIMILAR_CORPORA[crowd])))
    assignment_counts = []
    original_unsettled = near_dedup._unsettled

    def spy_unsettled(*args):
        members_df = original_unsettled(*args)
        assignment_counts.append(
            near_dedup._assign_all_tiles(
                members_df.filter(near_dedup.IS_LARGE_BUCKET)
            ).count()
        )
        return members_df

    monkeypatch.setattr(near_dedup, "_unsettled", spy_unsettled)
    assert_rows(
        near_duplicate_groups(documents(rows), shingle_words=4, block_size=8),
        brute_force_clusters(rows, 4),
    )
    assert assignment_counts[0] > 100 * len(rows) and assignment_counts[-1] == 0


def test_overlap_bound_keeps_pair_at_exact_threshold(spark, table):
    shared_words = generate_words(80, "shared")
    unique_word_counts = [(1, 10), (2, 10), (3, 11), (4, 50), (5, 50), (5, 10)]
    rows = [
        (
            doc_id,
            " ".join(shared_words + [f"own{doc_id}x{count}x{i}" for i in range(count)]),
        )
        for doc_id, count in unique_word_counts
    ]
    docs_df = table(DOCUMENT_SCHEMA, rows)
    members_df = table(
        "bucket long, doc_id long", [(0, doc_id) for doc_id in range(1, 6)]
    )
    sketches_df = near_dedup._compute_sketches(docs_df, 1, MinHasher(0.8, 5, 1e-6))
    with working_tables(spark, "test") as store:
        assert_rows(
            filter_by_overlap_bound(
                members_df, docs_df, sketches_df, 1, Fraction(4, 5), store
            ),
            [(0, 1), (0, 2), (0, 5)],
        )


def test_near_dedup_query_matches_brute_force(spark):
    rows = to_rows(
        run_sql(get_data_dir("sf0.001"), "SELECT doc_id, text FROM documents")
    )
    assert_rows(
        queries.near_dedup(spark, get_data_dir("sf0.001")),
        brute_force_clusters(rows, 4),
    )


def test_keeps_one_row_per_cluster_with_all_columns(documents):
    text = generate_sentence(100, "kept")
    expected = [
        (1, text),
        (4, None),
        (5, None),
        (6, "one text"),
        (6, "another"),
        (None, text),
        (None, text),
    ]
    docs_df = documents(
        [*expected, (1, text), (2, text.upper()), (3, f"{text} more"), (6, "another")]
    )
    assert_rows(drop_near_duplicates(docs_df), to_rows(documents(expected)))


def test_handles_empty_input(documents):
    assert near_duplicate_groups(documents([])).count() == 0


def test_finds_connected_components_spanning_multiple_tasks(spark, table):
    nodes = random.Random(2).sample(range(10_000), 400)
    edges = [
        *zip(nodes[:120], nodes[1:121], strict=True),
        *((nodes[200], leaf) for leaf in nodes[201:]),
    ]
    edges = random.Random(3).sample(
        [sorted(edge, reverse=True) for edge in edges], len(edges)
    )
    find = build_component_lookup(edges)
    with working_tables(spark, "test") as store:
        components_df = connected_components(
            table("high long, low long", edges), store, links_per_task=60
        )
        assert_rows(
            components_df, [(node, find(node)) for node in nodes if find(node) != node]
        )


@pytest.mark.parametrize(
    "threshold, miss_probability", [(0.8, 1e-6), (0.7, 1e-3), (0.95, 1e-9), (1.0, 0.01)]
)
def test_false_negative_rate_at_threshold_is_within_miss_probability(
    threshold, miss_probability
):
    hasher = MinHasher(threshold, 5, miss_probability)
    size = HASHES_PER_BATCH
    batch_pmf = [
        math.comb(size, k) * threshold**k * (1 - threshold) ** (size - k)
        for k in range(size + 1)
    ]
    match_pmf = np.ones(1)
    false_negative_rate = (1 - threshold**5) ** hasher.bands
    for min_matches in hasher.needed:
        match_pmf = np.convolve(match_pmf, batch_pmf)
        false_negative_rate += match_pmf[:min_matches].sum()
        match_pmf[:min_matches] = 0
    assert false_negative_rate <= miss_probability


def test_pruning_bound_matches_beta_posterior():
    grid = np.linspace(0, 1, 200_001)

    def compute_tail_probability(matches):
        density = grid**matches * (1 - grid) ** (64 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(64, 0.8, 1e-4)
    assert (
        compute_tail_probability(min_matches - 1)
        < 1e-4
        <= compute_tail_probability(min_matches)
    )


def test_signatures_estimate_jaccard_similarity_and_prune_dissimilar_pairs():
    hasher = MinHasher(0.8, 5, 1e-6)
    rng = np.random.default_rng(4)
    for n_shared, expected_pair_count in ((400, 200), (150, 0)):
        hash_pools = rng.integers(0, 2**64, (200, 500), np.uint64)
        hash_sets = [
            *hash_pools[:, : 250 + n_shared // 2],
            *hash_pools[:, 250 - n_shared // 2 :],
        ]
        signatures = np.array(
            [np.frombuffer(hasher.sign(hashes), "<u2") for hashes in hash_sets]
        )
        match_rates = (signatures[:200] == signatures[200:]).mean(axis=1)
        similarity = n_shared / 500
        assert match_rates.mean() == pytest.approx(similarity, abs=0.01)
        assert match_rates.var() == pytest.approx(
            similarity * (1 - similarity) / hasher.size, rel=0.3
        )
        assert (
            len(hasher.survivors(signatures, np.arange(200), np.arange(200, 400)))
            == expected_pair_count
        )
