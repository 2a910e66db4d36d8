from __future__ import annotations

import random
from itertools import combinations

import pytest

from obsforge.llm import jaccard_join, queries
from obsforge.llm.components import connected_components
from obsforge.llm.jaccard_join import JaccardJoin
from tests.llm import corpora


def build_shingle_sets(texts: dict, width: int) -> dict[int, frozenset]:
    shingles = {}
    for doc_id, text in texts.items():
        words = corpora.split_lowercase_words(text)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = frozenset(
            " ".join(words[start : start + width]) for start in starts
        )
    return shingles


def find_similar_pairs(
    shingles: dict, threshold_percent: int
) -> dict[tuple[int, int], float]:
    similarities = {}
    for low_id, high_id in combinations(sorted(shingles), 2):
        min_size, max_size = sorted((len(shingles[low_id]), len(shingles[high_id])))
        if min_size and 100 * min_size >= threshold_percent * max_size:
            overlap = len(shingles[low_id] & shingles[high_id])
            if 100 * overlap >= threshold_percent * (
                union_size := min_size + max_size - overlap
            ):
                similarities[high_id, low_id] = overlap / union_size
    return similarities


def brute_force_clusters(texts: dict, width: int, threshold_percent: int) -> dict:
    shingles = build_shingle_sets(texts, width)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for high_id, low_id in find_similar_pairs(shingles, threshold_percent):
        if clusters[high_id] is not clusters[low_id]:
            clusters |= dict.fromkeys(
                merged := clusters[high_id] | clusters[low_id], merged
            )
    return {
        doc_id: (doc_id, len(shingles[doc_id]), min(clusters[doc_id]))
        for doc_id in shingles
    }


def generate_near_duplicates(seed: int) -> dict[int, str]:
    """Generate variants of one text, many near the threshold, plus a chain of incremental edits."""
    rng = random.Random(seed)
    variants = [corpora.generate_words(rng, 120)]
    for _ in range(150):
        words = corpora.apply_random_edits(
            rng, rng.choice(variants[:12]), rng.randint(0, 4)
        )
        variants.append(words[: len(words) - rng.randint(0, 6)])
    for _ in range(25):
        variants.append(corpora.apply_random_edits(rng, variants[-1], 2))
    rng.shuffle(variants)
    return {doc_id: " ".join(words) for doc_id, words in enumerate(variants)}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 50), (5, 100)])
def test_components_match_brute_force_on_dirty_input(spark, width, percent):
    texts = corpora.generate_texts_with_duplicates()
    components_df = JaccardJoin(width, percent / 100).components(
        corpora.make_dirty_documents_df(spark, texts)
    )
    assert corpora.collect_by_id(components_df) == brute_force_clusters(
        texts, width, percent
    )


def test_tiling_large_candidate_groups_preserves_components(
    spark, several_hops, no_broadcast, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SLICE_SETS", 4)
    texts = generate_near_duplicates(seed=4)
    components_df = JaccardJoin(4, 0.85, batch_bytes=8000).components(
        corpora.make_documents_df(spark, texts)
    )
    assert corpora.collect_by_id(components_df) == brute_force_clusters(texts, 4, 85)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE_SETS", 16)
    texts = generate_near_duplicates(seed=5) | {900: None, 901: ""}
    members_df, pairs_df = JaccardJoin().pairs(corpora.make_documents_df(spark, texts))
    shingles = build_shingle_sets(texts, 5)
    representatives = {
        i: min(j for j in shingles if shingles[j] == shingles[i]) if shingles[i] else i
        for i in shingles
    }
    assert {
        row.doc_id: row.representative for row in members_df.collect()
    } == representatives
    expected = find_similar_pairs(
        {doc_id: shingles[doc_id] for doc_id in representatives.values()}, 80
    )
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(100_000)]
    words_by_id = {1: words, 2: words[:85_000], 3: words[15_001:]}
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words_by_id.items()}
    components_df = JaccardJoin(1, 0.85).components(
        corpora.make_documents_df(spark, texts)
    )
    assert sorted(components_df.collect()) == [
        (1, 100_000, 1),
        (2, 85_000, 1),
        (3, 84_999, 3),
    ]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "", 3: ""}])
def test_empty_shingle_sets_form_singleton_components(spark, texts):
    components_df = JaccardJoin().components(corpora.make_documents_df(spark, texts))
    assert corpora.collect_by_id(components_df) == {
        doc_id: (doc_id, 0, doc_id) for doc_id in texts
    }


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(6).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(301, 300)]
    components_df = connected_components(
        spark.createDataFrame(edges, "high long, low long")
    )
    assert sorted(components_df.collect()) == [
        *((node, 0) for node in range(1, 200)),
        (301, 300),
    ]


def test_query_matches_brute_force(spark, tables, stored_texts):
    assert corpora.collect_by_id(
        queries.jaccard_join(spark, tables)
    ) == brute_force_clusters(stored_texts, 4, 85)
