from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsforge.llm import queries, suffix_array_dedup
from obsforge.llm.radix_sort import find_tied_suffixes
from obsforge.llm.suffix_array_dedup import remove_repeated_bytes
from obsforge.llm.texts import make_padded_buffer
from tests.llm import corpora


def brute_force_dedup(texts: dict, window: int) -> dict:
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data, removed = (texts[doc_id] or "").encode(), set()
        ngrams = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                removed.update(range(start, start + window))
        seen.update(ngrams)
        deduped_bytes = bytes(
            byte for position, byte in enumerate(data) if position not in removed
        )
        expected[doc_id] = (
            doc_id,
            len(data),
            corpora.positions_to_spans(removed),
            deduped_bytes,
        )
    return expected


@pytest.mark.parametrize("window", [8, 21, 50])
def test_matches_brute_force_on_dirty_input(spark, window):
    texts = corpora.generate_texts_with_duplicates()
    result_df = remove_repeated_bytes(
        corpora.make_dirty_documents_df(spark, texts), window
    )
    assert corpora.collect_by_id(result_df) == brute_force_dedup(texts, window)


@pytest.mark.parametrize("listed_anchors", [10**6, 0])
def test_matches_brute_force_with_skewed_anchors_and_multiple_shuffles(
    spark, several_hops, monkeypatch, listed_anchors
):
    monkeypatch.setattr(suffix_array_dedup, "MAX_CROWDED_ANCHORS", listed_anchors)
    rng = random.Random(2)
    texts = corpora.generate_texts_with_duplicates(seed=2, count=60)
    for doc_id in range(1000, 1300):
        before, after = (" ".join(corpora.generate_words(rng, 6)) for _ in range(2))
        texts[doc_id] = f"{before} one phrase that is in very many places {after}"
    result_df = remove_repeated_bytes(
        corpora.make_documents_df(spark, texts), batch_bytes=3000
    )
    assert corpora.collect_by_id(result_df) == brute_force_dedup(texts, 50)


def test_handles_long_document_and_many_duplicates(spark):
    long_text = " ".join(corpora.generate_words(random.Random(3), 100_000))
    texts = {0: long_text} | dict.fromkeys(range(1, 400), long_text[-70:])
    result_df = remove_repeated_bytes(
        corpora.make_documents_df(spark, texts), batch_bytes=100_000
    )
    assert corpora.collect_by_id(result_df) == brute_force_dedup(texts, 50)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_empty_input(spark, texts):
    result_df = remove_repeated_bytes(corpora.make_documents_df(spark, texts))
    assert corpora.collect_by_id(result_df) == brute_force_dedup(texts, 50)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 255]), min_size=20, max_size=200),
    st.integers(1, 20),
)
def test_radix_sort_groups_equal_windows_in_sorted_order(values, depth):
    data = bytes(values)
    starts = np.arange(len(values) - depth + 1)
    buffer = make_padded_buffer([np.frombuffer(data, np.uint8)])
    tied_indices, group_ids = find_tied_suffixes(
        buffer, starts, np.zeros_like(starts), depth
    )
    windows = [data[start : start + depth] for start in starts]
    duplicates = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[index] for index in tied_indices] == duplicates
    assert group_ids.tolist() == [
        sorted(set(duplicates)).index(window) for window in duplicates
    ]


def test_query_matches_brute_force(spark, tables, stored_texts):
    expected = {
        doc_id: (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_dedup(
            stored_texts, 50
        ).values()
    }
    assert corpora.collect_by_id(queries.suffix_array_dedup(spark, tables)) == expected
