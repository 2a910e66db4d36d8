from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from obsforge.llm import queries, tokenizing
from obsforge.llm.inputs import tokenizer_file
from obsforge.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from obsforge.llm.window_fitting import fit_windows
from tests.llm import corpora

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0 　",
    "  ",
    "\n\n",
    "a",
    "the",
    "é",
    "語",
    "—",
]
FRAGMENTS += ["😀", "'s", "'", "ll", "12", ".", "<|endoftext|>", "<|", "́"]


@cache
def library(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name=name))


@cache
def encoder(name: str = "byte_bpe_50k.json") -> tokenizing.Encoder:
    return tokenizing.get_encoder(
        Path(tokenizer_file(name=name)).read_text(encoding="utf-8")
    )


def get_reference_token_ids(
    text: str | None, name: str = "byte_bpe_50k.json"
) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(
    texts: list[str], name: str = "byte_bpe_50k.json"
) -> None:
    token_ids, token_counts = encoder(name).encode(pa.array(texts))
    actual = [
        part.tolist() for part in np.split(token_ids, np.cumsum(token_counts)[:-1])
    ]
    assert actual == [get_reference_token_ids(text, name) for text in texts]


def validate_and_get_sequence_lengths(chunks: list) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous and return sorted sequence lengths."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_wordwise_encoding_matches_reference_tokenizer(texts):
    assert isinstance(encoder(), tokenizing.WordwiseEncoder)
    assert_matches_reference_tokenizer(texts)


def test_encoding_matches_reference_with_cache_eviction_and_other_tokenizers(
    monkeypatch,
):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_BYTES", 0)
    for name in ("byte_bpe_50k.json", "byte_bpe_50k.json", "word_bpe_49k.json"):
        assert_matches_reference_tokenizer(["The cat  sat.\nThe end", "", " the"], name)


@given(st.lists(st.integers(1, 16)))
def test_packing_plan_matches_reference_best_fit(lengths):
    loads, assigned_counts = Counter(), Counter()
    for length, first_window, num_windows, chunks_per_window, offset in fit_windows(
        Counter(lengths), 16
    ):
        for window in range(first_window, first_window + num_windows):
            assert loads[window] == offset
            loads[window] += chunks_per_window * length
            assigned_counts[length] += chunks_per_window
    assert assigned_counts == Counter(lengths)
    assert sorted(loads.values()) == corpora.best_fit_bin_sizes(lengths, 16)


def test_packing_plan_stays_small_for_trillions_of_chunks():
    histogram = {length: 10**12 // length + length for length in range(1, 2049)}
    assert len(fit_windows(histogram, 2048)) < 50_000


def test_sequences_contain_every_token_once_on_dirty_input(spark, no_broadcast):
    texts = corpora.generate_texts_with_duplicates(count=40) | {
        9000: "long " * 20_000,
        9001: " a" * 63,
    }
    chunks_df = tokenize_and_chunk(
        corpora.make_dirty_documents_df(spark, texts), tokenizer_file(), 1, window=64
    )
    assigned_df = assign_chunks_to_sequences(chunks_df, window=64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df, 7, 64).collect()
    }
    chunks = sorted(assigned_df.collect())
    tokens_by_doc = defaultdict(list)
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == 64 and set(token_ids[sequence.n_tokens :]) <= {7}
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id
        assert chunk.start == len(tokens_by_doc[chunk.doc_id]) and chunk.start % 64 == 0
        tokens_by_doc[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ]
    assert tokens_by_doc == {
        doc_id: get_reference_token_ids(text) + [1] for doc_id, text in texts.items()
    }
    assert validate_and_get_sequence_lengths(chunks) == corpora.best_fit_bin_sizes(
        [chunk.length for chunk in chunks], 64
    )


def test_empty_input_yields_no_chunks_and_oversized_chunks_are_rejected(spark):
    empty_chunks_df = tokenize_and_chunk(
        corpora.make_documents_df(spark, {}), tokenizer_file(), 1
    )
    assert assign_chunks_to_sequences(empty_chunks_df).collect() == []
    with pytest.raises(ValueError, match="from 1 to 8 tokens"):
        assign_chunks_to_sequences(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            8,
        )


def test_query_packs_every_document_with_little_padding(spark, tables, stored_texts):
    chunks = queries.sequence_packing(spark, tables).collect()
    expected = []
    for doc_id, text in stored_texts.items():
        token_ids = np.array(get_reference_token_ids(text) + [1], "<u4")
        for start in range(0, len(token_ids), 2048):
            chunk_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    start,
                    len(chunk_tokens),
                    zlib.crc32(chunk_tokens),
                    len(token_ids),
                )
            )
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    sequence_lengths = validate_and_get_sequence_lengths(chunks)
    assert sequence_lengths[-1] == 2048 and sum(sequence_lengths) >= 0.99 * 2048 * len(
        sequence_lengths
    )
