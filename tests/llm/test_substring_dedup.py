from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from obsforge.llm import queries, substring_dedup
from obsforge.llm.cluster import materialize, ship_package
from obsforge.llm.corpus import Corpus
from obsforge.llm.substring_dedup import partition_by_prefix, remove_repeated_passages
from obsforge.llm.suffix_tree import SuffixTree
from tests.llm import corpora


def brute_force_dedup(texts: dict, window: int) -> dict:
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        words, removed = corpora.split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (ngram := " ".join(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        expected[doc_id] = (
            doc_id,
            len(words),
            len(removed),
            corpora.positions_to_spans(removed),
            deduped_text,
        )
    return expected


@pytest.mark.parametrize("window", [1, 3, 20])
def test_matches_brute_force_on_dirty_input(spark, window):
    texts = corpora.generate_texts_with_duplicates()
    result_df = remove_repeated_passages(
        corpora.make_dirty_documents_df(spark, texts), window
    )
    assert corpora.collect_by_id(result_df) == brute_force_dedup(texts, window)


@pytest.mark.parametrize("listed_prefixes", [10**6, 2])
def test_matches_brute_force_with_small_batches_and_multiple_shuffles(
    spark, several_hops, monkeypatch, listed_prefixes
):
    monkeypatch.setattr(substring_dedup, "MAX_CROWDED_PREFIXES", listed_prefixes)
    texts = corpora.generate_texts_with_duplicates(seed=2)
    result_df = remove_repeated_passages(
        corpora.make_documents_df(spark, texts), batch_bytes=3000
    )
    assert corpora.collect_by_id(result_df) == brute_force_dedup(texts, 20)


def test_handles_long_document_and_many_duplicates(spark):
    rng = random.Random(3)
    words = corpora.generate_words(rng, 120_000)
    texts = {0: " ".join(words + words[-30:])} | dict.fromkeys(
        range(1, 400), " ".join(words[-25:])
    )
    texts[400] = " ".join(words[5:20_000])
    result_df = remove_repeated_passages(
        corpora.make_documents_df(spark, texts), batch_bytes=100_000
    )
    assert corpora.collect_by_id(result_df) == brute_force_dedup(texts, 20)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_empty_input(spark, texts):
    result_df = remove_repeated_passages(corpora.make_documents_df(spark, texts))
    assert corpora.collect_by_id(result_df) == brute_force_dedup(texts, 20)


def test_prefix_is_extended_until_no_longer_skewed(spark):
    ship_package(spark)
    rows = [
        (doc_id, 0, doc_id, f"all begin alike w{doc_id} end") for doc_id in range(3000)
    ]
    passages_df = spark.createDataFrame(
        rows, ["doc_id", "position", "likeness", "text"]
    )
    partitioning = partition_by_prefix(passages_df, window=5, group_bytes=8000)
    assert [len(partitioning.crowded.get(length, ())) for length in range(1, 6)] == [
        1,
        1,
        1,
        0,
        0,
    ]
    assert partitioning.groups >= 9


def test_partition_count_scales_with_duplicate_count(spark):
    group_bytes, text = 20_000, "word " * 200
    for num_copies in (400, 1600):
        passages_df = spark.range(num_copies).selectExpr(
            "id AS doc_id", "0L AS position", "7L AS likeness", f"'{text}' AS text"
        )
        colocated_df = substring_dedup.colocate_duplicates(passages_df, group_bytes)
        sizes = [
            size
            for _, size in colocated_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(sizes) == num_copies and max(sizes) * len(text) <= 3 * group_bytes


def test_long_duplicates_do_not_skew_partitions(spark):
    lengths = [2000] * 100 + [21] * 2000
    texts = [
        " ".join(f"{doc_id}w{i}" for i in range(n)) for doc_id, n in enumerate(lengths)
    ]
    corpus = Corpus.of(corpora.make_documents_df(spark, dict(enumerate(2 * texts))))
    passages_df = materialize(
        substring_dedup.find_candidate_passages(corpus, window=20), "stretches"
    )
    by_partition = substring_dedup.colocate_duplicates(passages_df, 200_000).groupBy(
        spark_partition_id()
    )
    sizes = [
        size for _, size in by_partition.agg(F.sum(octet_length("text"))).collect()
    ]
    assert max(sizes) < sum(sizes) / 4


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=6, max_size=60), st.integers(1, 6))
def test_suffix_tree_nodes_match_repeated_substrings(symbols, depth):
    starts = np.arange(len(symbols) - 5)
    leaves, nodes = SuffixTree.build(np.array(symbols), starts, 6).leaves_below(depth)
    paths = [tuple(symbols[start : start + depth]) for start in starts]
    expected = {tuple(np.flatnonzero([p == path for p in paths])) for path in paths}
    actual = {tuple(leaves[nodes == node]) for node in nodes}
    assert actual == {group for group in expected if len(group) > 1}


def test_query_matches_brute_force(spark, tables, stored_texts):
    expected = {
        doc_id: (
            doc_id,
            num_words,
            num_removed,
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for doc_id, num_words, num_removed, _, deduped_text in brute_force_dedup(
            stored_texts, 20
        ).values()
    }
    assert corpora.collect_by_id(queries.substring_dedup(spark, tables)) == expected
