"""Removes duplicate passages using a word-level suffix tree partitioned by prefix.

1. Most suffixes cannot reach a deep node, because their window contains a shorter n-gram that is
   unique in the corpus. Counting one n-gram (the minimizer) per few windows filters them out with
   no false negatives.
2. The remaining suffixes are partitioned by variable-length prefix: a prefix is extended by one
   word while its suffixes would overload a task. Prefixes are then hashed into groups that fit in
   memory.
3. Each group builds its subtrees from the actual words, down to the window length. The leaves of
   an internal node at that depth are the occurrences of a repeat, and all but the first are
   removed. Overlapping occurrences are merged into maximal repeated passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, octet_length

from obsforge.llm import arrays
from obsforge.llm.blocks import BLOCK_SCHEMA, ShuffleStage, task_count
from obsforge.llm.cluster import materialize, work_tables
from obsforge.llm.corpus import BATCH_BYTES, Corpus, group_count
from obsforge.llm.counting import DistributedCounter, read_responses
from obsforge.llm.snippets import (
    SPAN_LIST_TYPE,
    Snippets,
    Spans,
    find_consecutive_runs,
    group_minimum,
    search_buckets,
    pack_snippets,
    derive_sender_id,
)
from obsforge.llm.suffix_tree import SuffixTree
from obsforge.llm.texts import Texts, split_batches, with_trailing_spaces

# Maximum number of hot prefixes to broadcast. Above this, the minimum prefix length is increased.
MAX_CROWDED_PREFIXES = 2**22

# Group size as a multiple of the batch size. A prefix is hot once it fills a quarter of a group.
_BATCHES_PER_GROUP = 2
_HOT_PREFIX_SAMPLES = 16
# Maximum suffixes per candidate passage, so that a long text is never expanded all at once.
_MAX_PASSAGE_LENGTH = 2**13


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier.

    Words are split on ASCII whitespace and compared without normalization. "Earlier" means in a
    document with a smaller id, or at a lower position in the same one, in the original input.
    Returns one row per document with `doc_id`, `n_words`, `n_removed`, `removed` (the maximal
    removed spans, in words) and `text` (the remaining words, joined by single spaces).

    A null text has no words, and texts shorter than the window keep all their words. Texts of any
    length are searched in full, but each must fit in a task. Rows with a null id are dropped, rows
    with the same id are deduplicated by keeping the greatest text, and other columns are ignored.
    Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    corpus = Corpus.of(documents, batch_bytes)
    with work_tables(documents.sparkSession, "repeated-passages") as persist_result:
        passages_df = materialize(find_candidate_passages(corpus, window), "stretches")
        spans_df = persist_result(
            _find_duplicate_spans(passages_df, window, _BATCHES_PER_GROUP * batch_bytes)
        )
    return corpus.map_batches_with(
        corpus.addressed(spans_df),
        _remove_spans,
        f"doc_id long, n_words long, n_removed long, removed {SPAN_LIST_TYPE}, text string",
    )


class _Windows:
    """A batch's windows, each with its minimizer: its half-length n-gram with the lowest hash."""

    def __init__(self, documents: pa.Table, window: int):
        self.words, word_counts = Texts.of(documents["text"]).words()
        self.first_words = arrays.lengths_to_offsets(word_counts)[:-1]
        window_counts = np.maximum(word_counts - window + 1, 0)
        self.starts = arrays.concat_ranges(self.first_words, window_counts)
        self.owners = arrays.lengths_to_segment_ids(window_counts)
        ngram_size = (window + 1) // 2
        ngram_hashes = arrays.ngram_hashes(self.words.hashes(), ngram_size)
        self.witnesses = arrays.sliding_min(ngram_hashes, window - ngram_size + 1)[
            self.starts
        ]
        # Adjacent windows sharing a minimizer count once, unless a new occurrence has just entered.
        has_entered = ngram_hashes[self.starts + window - ngram_size] == self.witnesses
        is_run_start = (
            arrays.run_start_mask(self.witnesses)
            | arrays.run_start_mask(self.owners)
            | has_entered
        )
        run_starts, self.run_lengths = arrays.run_starts_and_lengths(is_run_start)
        self.keys, self.key_of_run, self.counts = np.unique(
            arrays.mix64(self.witnesses[run_starts]),
            return_inverse=True,
            return_counts=True,
        )


def find_candidate_passages(corpus: Corpus, window: int) -> DataFrame:
    """Return the passages in which every window's minimizer occurs more than once in the corpus."""
    counter = DistributedCounter.over(corpus.batches)

    def request_counts(batch_id: int, documents: pa.Table) -> pa.Table:
        windows = _Windows(documents, window)
        return counter.ask(batch_id, windows.keys, windows.counts)

    def extract_passages(
        _batch: int, documents: pa.Table, responses: pa.Table
    ) -> pa.Table:
        windows, (is_repeated,) = _Windows(documents, window), read_responses(responses)
        candidates = np.flatnonzero(
            np.repeat(is_repeated[windows.key_of_run], windows.run_lengths)
        )
        run_starts, counts = find_consecutive_runs(
            windows.starts[candidates] + windows.owners[candidates]
        )
        run_indices, chunk_offsets, counts = arrays.split_segments(
            counts, _MAX_PASSAGE_LENGTH
        )
        run_starts = run_starts[run_indices] + chunk_offsets
        starts = windows.starts[candidates[run_starts]]
        doc_indices = windows.owners[candidates[run_starts]]
        lengths = counts + window - 1
        # The minimum of many hashes skews low. Rehash it so long passages don't all sort together.
        min_hashes = arrays.mix64(
            np.minimum.reduceat(windows.witnesses[candidates], run_starts)
        )
        return pa.table(
            {
                "doc_id": documents["doc_id"].to_numpy()[doc_indices],
                "position": starts - windows.first_words[doc_indices],
                "likeness": min_hashes.view(np.int64),
                "text": _join_words(
                    windows.words[arrays.concat_ranges(starts, lengths)], lengths
                ),
            }
        )

    responses_df = counter.answers(
        corpus.map_batches(request_counts, BLOCK_SCHEMA), lambda total: [total > 1]
    )
    schema = "doc_id long, position long, likeness long, text string"
    return corpus.map_batches_with(responses_df, extract_passages, schema)


@dataclass(frozen=True)
class _Suffixes:
    """Suffixes truncated to `window` words. Each starts at one of `words`."""

    snippets: Snippets
    words: Texts
    first_words: np.ndarray
    window: int

    @classmethod
    def of_stretches(cls, rows: pa.RecordBatch, window: int) -> _Suffixes:
        words, word_counts = Texts.of(rows["text"]).words()
        offsets = arrays.lengths_to_offsets(word_counts)[:-1]
        suffix_counts = word_counts - window + 1
        first_words = arrays.concat_ranges(offsets, suffix_counts)
        row_indices = arrays.lengths_to_segment_ids(suffix_counts)
        starts = words.starts[first_words]
        ends = (words.starts + words.lengths)[first_words + window - 1]
        snippets = Snippets(
            Texts(words.data, starts, ends + 1 - starts),
            rows["doc_id"].to_numpy()[row_indices],
            rows["position"].to_numpy()[row_indices]
            + first_words
            - offsets[row_indices],
        )
        return cls(snippets, words, first_words, window)

    @classmethod
    def of_group(cls, snippets: Snippets, window: int) -> _Suffixes:
        return cls(
            snippets,
            snippets.texts.words()[0],
            window * np.arange(len(snippets)),
            window,
        )

    def first_occurrences(self) -> tuple[np.ndarray, Spans]:
        """Return a mask of each window's first local occurrence, and the duplicates' spans."""
        tree = SuffixTree.build(self.words.codes(), self.first_words, self.window)
        leaves, nodes = tree.leaves_below(self.window)
        doc_ids = self.snippets.doc_id[leaves]
        positions = self.snippets.position[leaves]
        precedence = (doc_ids > group_minimum(nodes, doc_ids)).astype(
            np.int64
        ) << 32 | positions
        is_first = np.ones(len(self.snippets), bool)
        is_first[leaves] = precedence == group_minimum(nodes, precedence)
        return is_first, self.snippets[~is_first].spans(self.window)


@dataclass(frozen=True)
class PrefixPartition:
    """The top of the suffix tree: the hot prefixes, which have too many suffixes for one group.

    `crowded` maps each prefix length to the sorted hashes of its hot prefixes. Prefixes shorter
    than `shortest` are not listed and are all treated as hot.
    """

    crowded: dict[int, np.ndarray]
    shortest: int
    groups: int

    def groups_of(self, word_hashes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Assign each suffix to a group by hashing its shortest prefix that is not hot."""
        prefixes = np.zeros(len(suffixes), np.uint64)
        active = np.arange(len(suffixes))
        length = 0
        while len(active):
            prefixes[active] = _extend_prefix_hashes(
                prefixes[active], word_hashes[suffixes[active] + length]
            )
            length += 1
            if length >= self.shortest:
                active = active[
                    arrays.isin_sorted(prefixes[active], self.crowded.get(length, ()))
                ]
        return prefixes % np.uint64(self.groups)


def _extend_prefix_hashes(prefixes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return arrays.mix64(prefixes * arrays.GOLDEN_RATIO + word_hashes)


def partition_by_prefix(
    passages_df: DataFrame, window: int, group_bytes: int
) -> PrefixPartition:
    """Build the prefix partitioning by sampling suffixes at a fixed byte interval.

    Sampling only affects group assignment, not which passages are removed.
    """
    sample_interval = max(group_bytes // (4 * _HOT_PREFIX_SAMPLES), 1)

    def sample_prefixes(
        sender_id: int, suffixes: _Suffixes
    ) -> Iterator[pa.RecordBatch]:
        word_hashes = suffixes.words.hashes()
        window_hashes = arrays.ngram_hashes(word_hashes, window)[suffixes.first_words]
        order = np.argsort(window_hashes)
        distinct = order[arrays.run_start_mask(window_hashes[order])]
        ends = np.cumsum(suffixes.snippets.texts.lengths[distinct])
        sample_offsets = np.arange(
            sender_id % sample_interval, ends[-1], sample_interval
        )
        sampled = suffixes.first_words[
            distinct[np.searchsorted(ends, sample_offsets, "right")]
        ]
        prefixes = np.zeros(len(sampled), np.uint64)
        for length in range(1, window + 1):
            prefixes = _extend_prefix_hashes(
                prefixes, word_hashes[sampled + length - 1]
            )
            lengths = np.full(len(sampled), length)
            yield pa.record_batch(
                {"length": lengths, "prefix": prefixes.view(np.int64)}
            )

    samples_df = _map_suffixes(
        passages_df, window, group_bytes, sample_prefixes, "length long, prefix long"
    )
    counts_df = materialize(samples_df.groupBy("length", "prefix").count(), "prefixes")
    is_hot = (col("count") >= _HOT_PREFIX_SAMPLES) & (col("length") < window)
    length_stats = (
        counts_df.groupBy("length").agg(F.sum("count"), count_if(is_hot)).collect()
    )
    min_length = 1
    while (
        sum(count for length, _, count in length_stats if length >= min_length)
        > MAX_CROWDED_PREFIXES
    ):
        min_length += 1
    hot_prefixes = counts_df.filter(is_hot & (col("length") >= min_length)).toArrow()
    lengths = hot_prefixes["length"].to_numpy()
    hashes = hot_prefixes["prefix"].to_numpy().view(np.uint64)
    total_bytes = sample_interval * max(
        (n_samples for _, n_samples, _ in length_stats), default=0
    )
    return PrefixPartition(
        {
            length: np.sort(hashes[lengths == length])
            for length in np.unique(lengths).tolist()
        },
        min_length,
        group_count(passages_df.sparkSession, total_bytes, group_bytes),
    )


def colocate_duplicates(passages_df: DataFrame, group_bytes: int) -> DataFrame:
    """Range-partition and sort passages so that duplicates are colocated.

    The partition key includes the document id, so a heavily duplicated passage is still split
    across tasks. The partition count is based on the uncompressed text size, because repeated
    passages compress too well for their stored size to be a useful estimate.
    """
    spark = passages_df.sparkSession
    sort_cols = ("likeness", "doc_id", "position")
    (total_bytes,) = passages_df.agg(F.sum(octet_length("text"))).first()
    n_partitions = task_count(spark, group_count(spark, total_bytes or 0, group_bytes))
    return passages_df.repartitionByRange(
        n_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)


def _map_suffixes(
    passages_df: DataFrame,
    window: int,
    group_bytes: int,
    func: Callable[[int, _Suffixes], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to chunks of suffixes that fit in memory, in passage order."""

    def process_partition(batches):
        for rows in split_batches(batches, max(3 * group_bytes // window, 1)):
            sender_id = derive_sender_id(rows, "doc_id", "position")
            yield from func(sender_id, _Suffixes.of_stretches(rows, window))

    return passages_df.mapInArrow(process_partition, schema)


def _find_duplicate_spans(
    passages_df: DataFrame, window: int, group_bytes: int
) -> DataFrame:
    passages_df = colocate_duplicates(passages_df, group_bytes)
    partitioner = partition_by_prefix(passages_df, window, group_bytes)
    partitioner_bc = passages_df.sparkSession.sparkContext.broadcast(partitioner)
    stage = ShuffleStage.first(partitioner.groups)

    def build_shuffle_blocks(
        sender_id: int, suffixes: _Suffixes
    ) -> Iterator[pa.RecordBatch]:
        is_first, duplicate_spans = suffixes.first_occurrences()
        group_ids = partitioner_bc.value.groups_of(
            suffixes.words.hashes(), suffixes.first_words[is_first]
        )
        yield from pack_snippets(
            stage, sender_id, suffixes.snippets[is_first], group_ids, duplicate_spans
        ).to_batches()

    blocks_df = _map_suffixes(
        passages_df, window, group_bytes, build_shuffle_blocks, BLOCK_SCHEMA
    )
    combine = partial(_search_group, window=window)
    return search_buckets(
        blocks_df, stage, combine, lambda snippets: combine(snippets)[1]
    )


def _search_group(snippets: Snippets, window: int) -> tuple[np.ndarray, Spans]:
    return _Suffixes.of_group(snippets, window).first_occurrences()


def _join_words(words: Texts, word_counts: np.ndarray) -> pa.StringArray:
    """Join consecutive words with single spaces, using `word_counts[i]` words for text `i`."""
    words = with_trailing_spaces(words)
    offsets = arrays.lengths_to_offsets(words.lengths)[
        arrays.lengths_to_offsets(word_counts)
    ]
    texts = Texts(words.data, offsets[:-1], np.maximum(np.diff(offsets) - 1, 0))
    return texts.to_arrow().cast(pa.binary()).view(pa.string())


def _remove_spans(_batch: int, documents: pa.Table, found: pa.Table) -> pa.Table:
    doc_ids = documents["doc_id"].to_numpy()
    spans = Spans.of(found).merged()
    words, word_counts = Texts.of(documents["text"]).words()
    removed, n_removed = spans.per_document(doc_ids)
    remaining_words = words[
        ~spans.coverage(doc_ids, arrays.lengths_to_offsets(word_counts), len(words))
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": word_counts,
            "n_removed": n_removed,
            "removed": removed,
            "text": _join_words(remaining_words, word_counts - n_removed),
        }
    )
