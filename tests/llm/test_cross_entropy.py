from __future__ import annotations

import math
from collections import Counter

import pytest

from obsforge.llm import queries
from obsforge.llm.cross_entropy import CrossEntropyDifference
from obsforge.llm.inputs import read_table
from tests.llm import corpora

UNKNOWN = "<unknown word>"
START = "<start of text>"
END = "<end of text>"


def brute_force_scores(
    texts: dict, target_ids: set, order: int, smoothing: float
) -> dict:
    """Score each document with leave-one-out target and background n-gram models."""
    words = {
        doc_id: corpora.split_lowercase_words(text) for doc_id, text in texts.items()
    }
    doc_freq = Counter(word for doc_id in target_ids for word in set(words[doc_id]))
    doc_ngrams, counts = {}, {}
    for doc_id in texts:
        tokens = [word if doc_freq[word] >= 2 else UNKNOWN for word in words[doc_id]]
        padded = [START] * (order - 1) + tokens + [END]
        doc_ngrams[doc_id] = [
            tuple(padded[i : i + order]) for i in range(len(tokens) + 1)
        ]
        ngrams = [
            full_ngram[start:]
            for full_ngram in doc_ngrams[doc_id]
            for start in range(order)
        ]
        counts[doc_id] = Counter(ngrams + [(*ngram[:-1], None) for ngram in ngrams])

    def compute_cross_entropy(doc_id: int, model: Counter, scale: float) -> float:
        bits = 0.0
        for full_ngram in doc_ngrams[doc_id]:
            prob = (
                scale * model[full_ngram[-1:]] + (full_ngram[-1] in (UNKNOWN, END))
            ) / (
                scale * model[None,] + 2
            )
            for ngram in (full_ngram[-length:] for length in range(2, order + 1)):
                context_count = scale * model[(*ngram[:-1], None)]
                prob = (scale * model[ngram] + smoothing * prob) / (
                    context_count + smoothing
                )
            bits -= math.log2(prob)
        return bits / len(doc_ngrams[doc_id])

    corpus_counts, target_counts = (
        sum((counts[i] for i in ids), Counter()) for ids in (texts, target_ids)
    )
    expected = {}
    for doc_id in texts:
        background = corpus_counts - counts[doc_id]
        target = (
            target_counts - counts[doc_id] if doc_id in target_ids else target_counts
        )
        scale = target[None,] / max(background[None,], 1)
        losses = compute_cross_entropy(doc_id, target, 1), compute_cross_entropy(
            doc_id, background, scale
        )
        token_counts = len(doc_ngrams[doc_id]), counts[doc_id][UNKNOWN,]
        expected[doc_id] = (
            doc_id,
            doc_id in target_ids,
            *token_counts,
            *losses,
            losses[0] - losses[1],
        )
    return expected


def assert_scores(scores_df, expected: dict) -> None:
    rows = {
        doc_id: tuple(row) for doc_id, row in corpora.collect_by_id(scores_df).items()
    }
    assert rows == {
        doc_id: pytest.approx(row, abs=1e-9) for doc_id, row in expected.items()
    }


def make_ids_df(spark, ids):
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


@pytest.mark.parametrize("order", [1, 2])
def test_scores_match_brute_force_on_dirty_input(spark, order):
    texts = corpora.generate_texts_with_duplicates(count=50)
    target_ids = list(texts)[::2]
    targets_df = corpora.with_conflicting_columns(
        make_ids_df(spark, [*target_ids, *target_ids, None, 10**9])
    )
    documents_df = corpora.make_dirty_documents_df(spark, texts)
    scores_df = CrossEntropyDifference(order, 5.0).score(documents_df, targets_df)
    assert_scores(scores_df, brute_force_scores(texts, set(target_ids), order, 5.0))


def test_scores_match_brute_force_with_small_batches_long_text_and_multiple_shuffles(
    spark, several_hops
):
    texts = corpora.generate_texts_with_duplicates(count=40) | {
        7000: "ka lo mi " * 5000 + "su"
    }
    target_ids = list(texts)[::3]
    scorer = CrossEntropyDifference(order=3, smoothing=5.0, batch_bytes=3000)
    scores_df = scorer.score(
        corpora.make_documents_df(spark, texts), make_ids_df(spark, target_ids)
    )
    assert_scores(scores_df, brute_force_scores(texts, set(target_ids), 3, 5.0))


@pytest.mark.parametrize("texts", [{}, {1: None}, {1: "a b", 2: "a c"}])
def test_scores_are_zero_for_empty_target_set(spark, texts):
    scores_df = CrossEntropyDifference().score(
        corpora.make_documents_df(spark, texts), make_ids_df(spark, [])
    )
    assert {row.doc_id: row.score for row in scores_df.collect()} == dict.fromkeys(
        texts, 0.0
    )


def test_held_out_high_quality_documents_score_lower_than_low_quality(spark, tables):
    documents_df, labels_df = (
        read_table(spark, tables, name) for name in ("documents", "labels")
    )
    targets_df = labels_df.filter("quality = 1 AND doc_id % 3 > 0")
    scores_df = CrossEntropyDifference().score(documents_df, targets_df)
    rows = scores_df.filter("NOT in_target").join(labels_df, "doc_id").collect()
    good_scores, poor_scores = (
        [row.score for row in rows if row.quality == quality] for quality in (1, 0)
    )
    assert sum(a < b for a in good_scores for b in poor_scores) >= 0.7 * len(
        good_scores
    ) * len(poor_scores)


def test_query_scores_every_document(spark, tables, stored_texts):
    rows_by_id = corpora.collect_by_id(queries.cross_entropy_scores(spark, tables))
    token_counts = {
        doc_id: len(corpora.split_words(text)) + 1
        for doc_id, text in stored_texts.items()
    }
    assert {doc_id: row.n_tokens for doc_id, row in rows_by_id.items()} == token_counts
    assert all(math.isfinite(row.score) for row in rows_by_id.values())
