"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

The *target* model counts n-grams in selected documents and the *background* model in all documents.
Both use the same vocabulary, order and smoothing, and background counts are scaled to the target's
size. A low score means the document is more likely under the target model.

The models are never collected or broadcast. Each batch of documents requests the corpus-wide counts
of its own words and n-grams (see `counting`).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from obsforge.llm import arrays
from obsforge.llm.blocks import BLOCK_SCHEMA
from obsforge.llm.cluster import materialize
from obsforge.llm.corpus import BATCH_BYTES, Corpus
from obsforge.llm.counting import DistributedCounter, read_responses
from obsforge.llm.texts import Texts
from obsforge.operators.joins import union_all

# Sentinel hashes for special tokens.
_UNKNOWN, _END, _START, _ANY = arrays.mix64(np.arange(1, 5, dtype=np.uint64))

_SCORES_SCHEMA = (
    "doc_id long, in_target boolean, n_tokens long, n_unknown long,"
    " target_loss double, background_loss double, score double"
)


@dataclass(frozen=True)
class CrossEntropyDifference:
    """Interpolated n-gram models of the given `order`, over words and an end-of-text token.

    Text is split on ASCII whitespace and ASCII letters are lowercased. The vocabulary contains
    words found in at least `min_documents` target documents; all others map to one unknown token.
    Each order uses the next lower order as a prior with a weight of `smoothing` pseudo-counts:

        P(word | context) = (count(context word) + smoothing * P(word | shorter context))
                            / (count(context) + smoothing)

    At the unigram level, the unknown and end tokens get add-one smoothing. Scoring is
    leave-one-out: a document's own n-grams are excluded from both models, so membership in the
    target set does not bias its score.
    """

    order: int = 2
    smoothing: float = 1000.0
    min_documents: int = 2
    batch_bytes: int = BATCH_BYTES

    def __post_init__(self):
        if self.order < 1 or self.smoothing <= 0 or self.min_documents < 2:
            raise ValueError("need order >= 1, smoothing > 0 and min_documents >= 2")

    def score(self, documents: DataFrame, target_ids: DataFrame) -> DataFrame:
        """Score every document against the documents whose `doc_id` is in `target_ids`.

        Returns `doc_id`, `in_target`, `n_tokens`, `n_unknown`, the mean `target_loss` and
        `background_loss` in bits per token, and `score` (`target_loss - background_loss`).

        Null or blank text has only the end token, and text is never truncated. Rows with a null id
        are dropped, duplicate ids keep the greatest text, and other columns are ignored. Null,
        duplicate and unmatched target ids have no effect. With no target documents, the models are
        identical and all scores are 0. Empty input produces no rows.
        """
        corpus = Corpus.of(documents, self.batch_bytes)
        counter = DistributedCounter.over(corpus.batches)

        def request_word_counts(
            batch_id: int, rows: pa.Table, side_input: pa.Table
        ) -> pa.Table:
            words = _Words(rows, side_input)
            return counter.ask(batch_id, words.keys, words.target_documents())

        def request_ngram_counts(
            batch_id: int, rows: pa.Table, side_input: pa.Table
        ) -> pa.Table:
            ngrams = _Ngrams(_Words(rows, side_input), side_input, self.order)
            return counter.ask(batch_id, ngrams.keys, *ngrams.counts())

        def append_responses(
            side_input: DataFrame, topic: str, responses: DataFrame
        ) -> DataFrame:
            return union_all(
                [
                    side_input,
                    materialize(responses, topic).withColumn("topic", lit(topic)),
                ]
            )

        targets = target_ids.select(col("doc_id").cast("long")).dropna().distinct()
        side_input = materialize(corpus.addressed(targets), "targets").withColumn(
            "topic", lit("targets")
        )
        requests = corpus.map_batches_with(
            side_input, request_word_counts, BLOCK_SCHEMA
        )
        vocab_responses = counter.answers(
            requests, lambda doc_freq: [doc_freq >= self.min_documents]
        )
        side_input = append_responses(side_input, "vocabulary", vocab_responses)
        requests = corpus.map_batches_with(
            side_input, request_ngram_counts, BLOCK_SCHEMA
        )
        side_input = append_responses(side_input, "ngrams", counter.answers(requests))
        return corpus.map_batches_with(side_input, self._score_batch, _SCORES_SCHEMA)

    def _score_batch(
        self, _batch_id: int, rows: pa.Table, side_input: pa.Table
    ) -> pa.Table:
        ngrams = _Ngrams(_Words(rows, side_input), side_input, self.order)
        target_counts, corpus_counts = read_responses(
            _filter_by_topic(side_input, "ngrams")
        )
        own_counts = ngrams.own_counts()
        target = [
            target_counts[key_idx] - counts * ngrams.in_target[doc_idx]
            for key_idx, doc_idx, counts in zip(
                ngrams.places, ngrams.owners, own_counts
            )
        ]
        background = [
            corpus_counts[key_idx] - counts
            for key_idx, counts in zip(ngrams.places, own_counts)
        ]
        scale = target[0] / np.maximum(background[0], 1)
        for counts, doc_idx in zip(background, ngrams.owners):
            counts *= scale[doc_idx]
        target_loss, background_loss = (
            self._loss(ngrams, model) for model in (target, background)
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "in_target": ngrams.in_target,
                "n_tokens": ngrams.lengths,
                "n_unknown": np.add.reduceat(
                    ngrams.is_special, ngrams.firsts, dtype=np.int64
                )
                - 1,
                "target_loss": target_loss,
                "background_loss": background_loss,
                "score": target_loss - background_loss,
            }
        )

    def _loss(self, ngrams: _Ngrams, counts: list[np.ndarray]) -> np.ndarray:
        """Return each document's mean loss. `counts[n]` counts the n-gram ending at each token."""
        last_idx = ngrams.firsts + ngrams.lengths - 1
        probability = (counts[1] + ngrams.is_special) / np.repeat(
            counts[0] + 2, ngrams.lengths
        )
        for lower_order_counts, ngram_counts in zip(counts[1:], counts[2:]):
            context_counts = np.roll(lower_order_counts, 1)
            context_counts[ngrams.firsts] = counts[1][
                last_idx
            ]  # Start and end counts are equal.
            probability = (ngram_counts + self.smoothing * probability) / (
                context_counts + self.smoothing
            )
        return -np.add.reduceat(np.log2(probability), ngrams.firsts) / ngrams.lengths


def _filter_by_topic(side_input: pa.Table, topic: str) -> pa.Table:
    return side_input.filter(pc.equal(side_input["topic"], topic))


class _Words:
    """The words of a batch, dictionary-encoded as indices into its distinct word hashes."""

    def __init__(self, rows: pa.Table, side_input: pa.Table):
        words, self.counts = Texts.of(pc.ascii_lower(rows["text"])).words()
        self.keys, self.indices = np.unique(words.hashes(), return_inverse=True)
        target_ids = _filter_by_topic(side_input, "targets")["doc_id"].to_numpy()
        self.in_target = np.isin(rows["doc_id"].to_numpy(), target_ids)

    def target_documents(self) -> np.ndarray:
        """Return each distinct word's document frequency in the batch's target documents."""
        doc_idx = arrays.lengths_to_segment_ids(self.counts)
        packed = np.sort((doc_idx << 32 | self.indices)[self.in_target[doc_idx]])
        return np.bincount(
            packed[arrays.run_start_mask(packed)] & 0xFFFFFFFF, minlength=len(self.keys)
        )


class _Ngrams:
    """The n-grams of a batch.

    `places[n]` and `owners[n]` hold the key index and document index of the n-gram ending at each
    token. Order 0 counts all tokens and has one entry per document.
    """

    def __init__(self, words: _Words, side_input: pa.Table, order: int):
        (in_vocab,) = read_responses(_filter_by_topic(side_input, "vocabulary"))
        tokens = np.where(in_vocab, words.keys, _UNKNOWN)[words.indices]
        tokens = np.insert(tokens, np.cumsum(words.counts), _END)
        self.in_target = words.in_target
        self.lengths = words.counts + 1
        self.firsts = arrays.lengths_to_offsets(self.lengths)[:-1]
        self.is_special = (tokens == _UNKNOWN) | (tokens == _END)
        hashes = [np.full(len(self.lengths), _ANY), tokens]
        for length in range(2, order + 1):
            contexts = np.roll(hashes[-1], 1)
            contexts[self.firsts] = _START
            hashes.append(
                arrays.mix64(
                    contexts * arrays.GOLDEN_RATIO + tokens + np.uint64(length)
                )
            )
        self.keys, key_idx = np.unique(np.concatenate(hashes), return_inverse=True)
        self.places = np.split(
            key_idx, len(self.lengths) + len(tokens) * np.arange(order)
        )
        self.owners = [
            np.arange(len(self.lengths)),
            *[arrays.lengths_to_segment_ids(self.lengths)] * order,
        ]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's count in the batch's target documents and in the whole batch."""

        def count_keys(doc_mask: np.ndarray) -> np.ndarray:
            token_mask = np.repeat(doc_mask, self.lengths)
            key_idx = np.concatenate(
                [indices[token_mask] for indices in self.places[1:]]
            )
            counts = np.bincount(key_idx, minlength=len(self.keys))
            counts[self.places[0][0]] = token_mask.sum()
            return counts

        return count_keys(self.in_target), count_keys(np.ones_like(self.in_target))

    def own_counts(self) -> list[np.ndarray]:
        """Return each n-gram's count within its own document, as one array per order."""
        counts_by_order = [self.lengths.astype(float)]
        for key_idx, doc_idx in zip(self.places[1:], self.owners[1:]):
            packed = np.sort(key_idx << 32 | np.arange(len(key_idx)))
            token_idx = packed & 0xFFFFFFFF
            is_run_start = arrays.run_start_mask(packed >> 32) | arrays.run_start_mask(
                doc_idx[token_idx]
            )
            _, run_lengths = arrays.run_starts_and_lengths(is_run_start)
            counts_by_order.append(np.empty(len(key_idx)))
            counts_by_order[-1][token_idx] = np.repeat(run_lengths, run_lengths)
        return counts_by_order
