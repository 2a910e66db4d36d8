"""Detect benchmark passages in training documents, allowing for word substitutions.

A *seed* hashes a subset of the positions in a window of words. For any allowed set of
substitutions, at least one mask avoids them all, so joining on seeds finds every overlap. A Bloom
filter of the benchmark seeds drops nearly all training seeds before the shuffle. Each distinct
candidate window is verified once, word by word, regardless of how many documents contain it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    size,
    struct,
)

from obsforge.llm import arrays
from obsforge.llm.bloom import BloomFilter
from obsforge.llm.cluster import (
    repartition_if_small,
    salted_join,
    materialize,
    ship_package,
    work_tables,
)
from obsforge.llm.corpus import select_id_and_text, deduplicate_by_doc_id
from obsforge.llm.texts import Texts, code_points, split_batches, lower_case_table

_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class SpacedSeeds:
    """Finds overlaps of `window` aligned words with at most `substitutions` mismatches.

    Words are case-insensitive runs of letters and digits, compared by 64-bit hash. A benchmark item
    shorter than the window is matched in full, with proportionally fewer substitutions. Items that
    are null or have fewer than `min_words` words are not treated as evidence of contamination. A
    passage shared by several items is attributed to the smallest `item_id`.

    Documents are never truncated. Null text is treated as empty and uncontaminated. Rows with a
    null `doc_id` are dropped, duplicate ids keep the greatest text, and other columns are ignored.
    An empty benchmark flags no documents, and empty input produces no rows.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if not (
            2 <= self.min_words <= self.window
            and 0 <= self.substitutions < self.window / 2
        ):
            raise ValueError(
                "need 2 <= min_words <= window, and under half the words substituted"
            )

    def masks(self, length: int) -> list[tuple[range, range]]:
        """Return the positions hashed by each seed in a window of `length` words.

        With k allowed substitutions, positions are assigned round-robin to k + 2 groups, so at
        least two groups contain no substitution. Each pair of groups forms a mask.
        """
        num_groups = self.substitutions * length // self.window + 2
        return list(
            combinations(
                (range(start, length, num_groups) for start in range(num_groups)), 2
            )
        )

    def overlaps(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per overlapping (document, benchmark item) pair.

        Columns are `doc_id`, `item_id`, `n_windows`, the minimum `substitutions` in any window, and
        the word offsets `start` and `end` (exclusive) spanning all matching windows.
        """
        spark = documents.sparkSession
        ship_package(spark)
        with work_tables(spark, "overlaps") as save_result:
            seeds = materialize(self._benchmark_seeds(benchmark), "seeds")
            hits = materialize(
                self._hits(deduplicate_by_doc_id(select_id_and_text(documents)), seeds),
                "hits",
            )
            matches = materialize(self._verified(hits, seeds), "matches")
            hit_positions = hits.select("doc_id", "position", "passage")
            return save_result(
                salted_join(hit_positions, matches, ["passage"], "doc_id", "inner")
                .groupBy("doc_id", "item_id")
                .agg(
                    count_distinct("position").alias("n_windows"),
                    F.min("substitutions").alias("substitutions"),
                    F.min("position").alias("start"),
                    F.max(col("position") + col("length")).alias("end"),
                )
            )

    def report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Summarize contamination per document.

        Columns are `doc_id`, `contaminated`, `n_items`, `n_windows` and the `item_id` with the most
        matching windows.
        """
        overlap_stats = (
            self.overlaps(documents, benchmark)
            .groupBy("doc_id")
            .agg(
                count("*").alias("n_items"),
                F.sum("n_windows").alias("n_windows"),
                F.min(struct(-col("n_windows"), "item_id"))["item_id"].alias("item_id"),
            )
        )
        doc_ids = select_id_and_text(documents).select("doc_id").dropna().distinct()
        report = doc_ids.join(overlap_stats, "doc_id", "left").fillna(
            0, ["n_items", "n_windows"]
        )
        contaminated = (col("n_items") > 0).alias("contaminated")
        return report.select("doc_id", contaminated, "n_items", "n_windows", "item_id")

    def decontaminate(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents with no benchmark overlap, preserving all columns."""
        flagged_ids = self.overlaps(documents, benchmark).select("doc_id")
        deduped_df = deduplicate_by_doc_id(documents)
        return deduped_df.join(
            flagged_ids, deduped_df["doc_id"] == flagged_ids["doc_id"], "left_anti"
        )

    def _seeds(self, hashes: np.ndarray, length: int) -> Iterator[np.ndarray]:
        """Yield one array per mask, holding the seed of the window at each position."""
        num_windows = max(len(hashes) - length + 1, 0)
        group_hashes = {}
        for group in {group for mask in self.masks(length) for group in mask}:
            factors = (
                arrays.mix64(np.array(group, np.uint64) + np.uint64(length << 32)) | 1
            )
            group_hashes[group] = sum(
                hashes[i : i + num_windows] * factor
                for i, factor in zip(group, factors)
            )
        return (
            group_hashes[first] + group_hashes[second]
            for first, second in self.masks(length)
        )

    def _benchmark_seeds(self, benchmark: DataFrame) -> DataFrame:
        def generate_item_seeds(batches):
            for items in split_batches(batches, _CHUNK_BYTES):
                hashes, counts = _word_hashes(items["text"])
                lengths = np.minimum(counts, self.window)
                offsets = arrays.lengths_to_offsets(counts)
                for length in np.unique(lengths[lengths >= self.min_words]).tolist():
                    num_windows = np.where(lengths == length, counts - length + 1, 0)
                    starts = arrays.concat_ranges(offsets[:-1], num_windows)
                    passages = pa.record_batch(
                        {
                            "item_id": items["item_id"].take(
                                arrays.lengths_to_segment_ids(num_windows)
                            ),
                            "item_words": _to_list_array(
                                hashes[starts[:, None] + np.arange(length)]
                            ),
                        }
                    )
                    for seeds in self._seeds(hashes, length):
                        yield passages.append_column(
                            "seed", seeds[starts].view(np.int64)
                        )

        items = benchmark.select("item_id", col("text").cast("string"))
        schema = f"item_id {items.dtypes[0][1]}, item_words array<long>, seed long"
        seeds = items.mapInArrow(generate_item_seeds, schema)
        return seeds.groupBy("seed", "item_words").agg(
            F.min("item_id").alias("item_id")
        )

    def _hits(self, documents: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
        """Return candidate windows that have a seed passing the benchmark's Bloom filter.

        Each row has the window's position and `passage` hash. `words` and `seeds` are populated
        only for the first occurrence of a passage in each chunk of documents.
        """
        lengths_df = benchmark_seeds.select(size("item_words")).distinct()
        lengths = [length for (length,) in lengths_df.collect()]
        bloom = BloomFilter.of(benchmark_seeds, "seed")
        bloom_bc = documents.sparkSession.sparkContext.broadcast(bloom)

        def find_candidate_windows(batches):
            for rows in split_batches(batches, _CHUNK_BYTES):
                hashes, counts = _word_hashes(rows["text"])
                offsets = arrays.lengths_to_offsets(counts)
                for length in lengths:
                    seeds = list(self._seeds(hashes, length))
                    starts = np.unique(
                        np.concatenate([bloom_bc.value.passing(keys) for keys in seeds])
                    )
                    doc_idx = np.searchsorted(offsets, starts, "right") - 1
                    in_bounds = starts + length <= offsets[doc_idx + 1]
                    starts, doc_idx = starts[in_bounds], doc_idx[in_bounds]
                    words = hashes[starts[:, None] + np.arange(length)]
                    passage_hashes = arrays.ngram_hashes(words.ravel(), length)[
                        ::length
                    ]
                    is_first = np.zeros(len(starts), bool)
                    is_first[np.unique(passage_hashes, return_index=True)[1]] = True
                    hits = {
                        "doc_id": rows["doc_id"].take(doc_idx),
                        "position": starts - offsets[doc_idx],
                        "passage": passage_hashes.astype(np.int64),
                        "words": _to_list_array(words, is_first),
                        "seeds": _to_list_array(
                            np.column_stack([keys[starts] for keys in seeds]), is_first
                        ),
                    }
                    yield pa.record_batch(hits)

        schema = "doc_id long, position long, passage long, words array<long>, seeds array<long>"
        return repartition_if_small(documents).mapInArrow(
            find_candidate_windows, schema
        )

    def _verified(self, hits: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
        """Return verified (passage, item) matches with the minimum substitutions for each."""
        passages = hits.select(
            "passage", "words", explode("seeds").alias("seed")
        ).distinct()
        num_mismatches = expr(
            "array_size(filter(words, (word, at) -> word <> item_words[at]))"
        )
        return (
            salted_join(passages, benchmark_seeds, ["seed"], "passage", "inner")
            .withColumns({"substitutions": num_mismatches, "length": size("words")})
            .filter(
                col("substitutions") * self.window <= col("length") * self.substitutions
            )
            .groupBy("passage", "length", "item_id")
            .agg(F.min("substitutions").alias("substitutions"))
        )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    points, lengths = code_points(texts)
    normalized = (
        lower_case_table(keep_digits=True).take(points).tobytes().decode("utf-32-le")
    )
    column = pa.array(
        [
            normalized[start:end]
            for start, end in pairwise(arrays.lengths_to_offsets(lengths))
        ]
    )
    words, counts = Texts.of(column).words()
    return words.hashes(), counts


def _to_list_array(
    rows: np.ndarray, row_mask: np.ndarray | bool = True
) -> pa.ListArray:
    """Convert a hash matrix to an Arrow list array, with empty lists where `row_mask` is false."""
    row_mask = np.broadcast_to(row_mask, len(rows))
    offsets = arrays.lengths_to_offsets(row_mask * rows.shape[1]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, rows[row_mask].ravel().view(np.int64))
