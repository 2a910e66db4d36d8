"""Texts stored as slices of one byte buffer, so tasks avoid creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from obsforge.llm.arrays import GOLDEN_RATIO, mix64, chunk_by_weight

SPACE = 0x20

_PADDING = np.full(16, SPACE, np.uint8)
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Arrow stores strings of up to this many bytes inline in their 16-byte view.
_INLINE_BYTES = 12
# Strings longer than this are rare among words and are hashed individually.
_SHORT_BYTES = 32


@dataclass(frozen=True)
class Texts:
    """Possibly overlapping byte strings. Buffer padding makes small reads past the end safe."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Load a column's UTF-8 bytes in order, with a space after each value. Nulls are empty."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        filled = column.cast(pa.large_binary()).fill_null(empty)
        data, offsets = get_binary_buffers(
            pc.binary_join_element_wise(filled, empty, space)
        )
        return cls(make_padded_buffer([data]), offsets[:-1], np.diff(offsets) - 1)

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, selection: np.ndarray | slice) -> Texts:
        return Texts(self.data, self.starts[selection], self.lengths[selection])

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Copy the strings into an Arrow array, gathering them from views into the buffer."""
        uint64_view = octets(self.data)
        views = np.empty((len(self), 2), np.uint64)
        views[:, 0] = (
            uint64_view[self.starts] & _LOW_BYTES[np.minimum(self.lengths, 4)]
        ) << 32
        views[:, 0] |= self.lengths.astype(np.uint64)
        views[:, 1] = self.starts << 32
        inline = np.flatnonzero(self.lengths <= _INLINE_BYTES)
        tail_masks = _LOW_BYTES[np.maximum(self.lengths[inline] - 4, 0)]
        views[inline, 1] = uint64_view[self.starts[inline] + 4] & tail_masks
        buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary_view(), len(self), buffers).cast(
            pa.large_binary()
        )

    def joined(self) -> np.ndarray:
        """Return the concatenated bytes of all strings."""
        return get_binary_buffers(self.to_arrow())[0]

    def codes(self) -> np.ndarray:
        """Dictionary-encode the strings and return their zero-based codes."""
        return self.to_arrow().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string that is deterministic across tasks."""
        uint64_view = octets(self.data)

        def read_block(selection: np.ndarray | slice, offset: int) -> np.ndarray:
            n_bytes = np.minimum(self.lengths[selection] - offset, 8)
            return uint64_view[self.starts[selection] + offset] & _LOW_BYTES[n_bytes]

        hashes = mix64(
            self.lengths.astype(np.uint64) * GOLDEN_RATIO + read_block(slice(None), 0)
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_BYTES, 8):
            hashes[pending] = mix64(hashes[pending] + read_block(pending, offset))
            pending = pending[self.lengths[pending] > offset + 8]
        for index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes

    def words(self) -> tuple[Texts, np.ndarray]:
        """Split on ASCII whitespace and return all words along with the word count of each text.

        The texts must fill their buffer in order and be separated by whitespace.
        """
        is_word_byte = (self.data != SPACE) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[::2].copy()
        counts = np.diff(np.searchsorted(starts, self.starts), append=len(starts))
        return Texts(self.data, starts, boundaries[1::2] - starts), counts


def make_padded_buffer(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate byte arrays into a padded buffer for `Texts`."""
    return np.concatenate([*parts, _PADDING])


def with_trailing_spaces(words: Texts) -> Texts:
    """Copy the words into a new buffer, each with exactly one trailing space."""
    lengths = words.lengths + 1
    data = make_padded_buffer([Texts(words.data, words.starts, lengths).joined()])
    ends = np.cumsum(lengths)
    data[ends - 1] = SPACE
    return Texts(data, ends - lengths, lengths)


def octets(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def get_binary_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a newly computed (unsliced) `large_binary` column."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column whose values are the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_python_strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a column to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    values = column.cast(pa.large_binary()).to_pylist()
    return [value.decode(errors="replace") if value else "" for value in values]


@cache
def lower_case_table(keep_digits: bool) -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps the rest to a space.

    Digits are preserved if `keep_digits` is true.
    """
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    is_word_char = (
        np.strings.isalnum(characters)
        if keep_digits
        else np.strings.isalpha(characters)
    )
    is_capital = np.strings.istitle(characters)
    characters[is_capital] = np.strings.lower(characters[is_capital])
    return np.where(is_word_char, characters.view(np.uint32), np.uint32(SPACE))


def code_points(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides; return all code points and the padded lengths."""
    strings = [f" {text} " for text in to_python_strings(column)]
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return points, np.fromiter(map(len, strings), np.int64, len(strings))


def chunk_text_column(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a column into slices that each hold at most `max_bytes` bytes plus one text."""
    return chunk_by_weight(pc.binary_length(column).fill_null(0).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying `chunk_text_column` to their `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_text_column(batch["text"], max_bytes)
    )
