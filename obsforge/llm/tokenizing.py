"""Encodes whole texts to token ids using a tokenizer file from the `tokenizers` library.

A byte-level BPE never merges across the start of a word, and most words are frequent. Each worker
therefore caches token ids by word and calls the library only on cache misses. Other tokenizer
types encode each text in full.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from obsforge.llm import arrays
from obsforge.llm.texts import SPACE, Texts, to_python_strings

# When a worker's word cache exceeds this size, entries that have not been reused are evicted.
MAX_KNOWN_BYTES = 32 * 2**20

_IDS = pa.list_(pa.uint32())
_WORDS_PER_CALL = 512
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_encoders: dict[bytes, Encoder] = {}


def get_encoder(tokenizer_json: str) -> Encoder:
    """Return the encoder for a tokenizer file's contents, cached on the worker across tasks."""
    key = hashlib.sha256(tokenizer_json.encode()).digest()
    if key not in _encoders:
        _encoders.clear()
        encoder_cls = (
            WordwiseEncoder
            if _supports_wordwise_encoding(json.loads(tokenizer_json))
            else Encoder
        )
        _encoders[key] = encoder_cls(tokenizer_json)
    return _encoders[key]


def _supports_wordwise_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and config["normalizer"] is None
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Encodes without special tokens, padding or truncation, regardless of the tokenizer config."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        encoded = [self._ids(text) for text in to_python_strings(texts)]
        counts = np.array([len(ids) for ids in encoded], np.int64)
        return np.concatenate([np.empty(0, np.uint32), *encoded]), counts

    def _ids(self, text: str) -> np.ndarray:
        # A single-item batch keeps tokenization on the task's own core.
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


class WordwiseEncoder(Encoder):
    """Splits valid UTF-8 before each word's leading whitespace character and caches ids by word."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        # Whitespace before an added token is tokenized like whitespace at the end of a text.
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.starts_word = np.arange(256) > SPACE
        self.starts_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(ord(token.content[0]) for token in added_tokens),
            ]
        ] = False
        self.known_words = pa.array([], pa.binary())
        self.known_ids = pa.array([], _IDS)
        self.was_needed = np.empty(0, bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        documents = Texts.of(texts)
        data = documents.data
        stops = documents.starts + documents.lengths
        is_boundary = (data == SPACE) | (data == ord("\n"))
        is_boundary[:-1] &= self.starts_word.take(data[1:])
        is_boundary[stops[-1] :] = False
        is_boundary[documents.starts] = is_boundary[stops] = True
        starts, lengths = arrays.run_starts_and_lengths(is_boundary)
        separators = np.searchsorted(starts, stops)
        lengths[separators] = 0
        words = Texts(data, starts, lengths).to_arrow().dictionary_encode()
        ids = self._ids_of(words.dictionary.cast(pa.binary())).take(words.indices)
        pa.default_memory_pool().release_unused()
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[separators], prepend=0
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if self.known_words.nbytes + self.known_ids.nbytes > MAX_KNOWN_BYTES:
            self.known_words = self.known_words.filter(self.was_needed)
            self.known_ids = self.known_ids.filter(self.was_needed)
            self.was_needed = np.zeros(len(self.known_words), bool)
        # Hashing the few input words and scanning the cache is faster than the reverse.
        matches = (
            pc.index_in(self.known_words, value_set=distinct_words)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        order, ids = self._encode_words(distinct_words.take(misses))
        cache_indices[misses[order]] = len(self.known_words) + np.arange(len(misses))
        self.was_needed = np.append(
            self.was_needed | (matches >= 0), np.zeros(len(misses), bool)
        )
        self.known_words = pa.concat_arrays(
            [self.known_words, distinct_words.take(misses[order])]
        )
        self.known_ids = pa.concat_arrays([self.known_ids, ids])
        return self.known_ids.take(cache_indices)

    def _encode_words(self, column: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a permutation of the words and their token ids in that order.

        Words that the pre-tokenizer would split apart again are concatenated and encoded in
        batches. Token byte lengths are then used to recover the word boundaries.
        """
        words = Texts.of(column)
        first_bytes = words.data[words.starts]
        can_append = (first_bytes == SPACE) | (first_bytes == ord("\n"))
        can_append &= self.starts_word[words.data[words.starts + 1]] & (
            words.lengths > 1
        )
        order = np.argsort(~can_append, kind="stable")
        joined = words[order].joined()
        byte_offsets = arrays.lengths_to_offsets(words.lengths[order])
        is_batch_start = ~can_append[order] | (
            np.arange(len(order)) % _WORDS_PER_CALL == 0
        )
        texts = np.split(joined, byte_offsets[:-1][is_batch_start])
        ids = np.concatenate([self._ids(text.tobytes().decode()) for text in texts])
        token_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self.token_bytes[ids]), byte_offsets
        )
        return order, pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)
