"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Sets are compared in size-banded tiles of bounded weight, where bitmap signatures prune most pairs
before sorted arrays are intersected (see `jaccard_tiles`). Tiling a whole band would compare all
its pairs, so bands are formed within *blocks*. This blocking introduces no false negatives:

- Prefix filtering: two similar sets must share one of their rarest shingles (their *prefix*). A
  set whose prefix contains only shingles unique to its document cannot match any other set.
- Identical sets are deduplicated and represented by their smallest id.
- A prefix shingle is assigned to the block of the smallest id that has it. Near-duplicates share
  most of their prefix, so each belongs to few blocks.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from obsforge.llm import arrays
from obsforge.llm.blocks import BLOCK_SCHEMA
from obsforge.llm.cluster import salted_join, materialize, work_tables
from obsforge.llm.components import connected_components
from obsforge.llm.corpus import BATCH_BYTES, Corpus, deduplicate_by_doc_id
from obsforge.llm.counting import DistributedCounter, read_responses
from obsforge.llm.jaccard_tiles import find_similar_pairs, find_component_edges
from obsforge.llm.texts import Texts, binary_column

# Approximate upper bounds on the number of shingles and sets in a slice (one side of a tile).
SLICE_SHINGLES = 2**19
SLICE_SETS = 512

_CELL_KEYS = ["block", "band"]
_TILE_KEYS = [*_CELL_KEYS, "row_slice", "column_slice"]


class SimilarPairs(NamedTuple):
    """`members`: `doc_id`, `n_shingles`, `representative` (the smallest id with an identical set).
    `pairs`: `high`, `low` and `similarity`, one row per pair of similar representatives.
    """

    members: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A document's set contains its
    distinct n-grams of `shingle_words` words; a shorter text is one shingle. A null or blank text
    has an empty set and matches nothing. Texts are never truncated. Rows with a null id are
    dropped, and rows are deduplicated by id, keeping the greatest text. Other columns are ignored,
    and empty input produces empty output.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    batch_bytes: int = BATCH_BYTES

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self._ratio <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `component_id` (the smallest connected id).

        Multi-slice cells are first compared only within each slice, which connects a large cluster
        of near-duplicates in linear time. A second pass compares all pairs not yet connected.
        """
        with work_tables(documents.sparkSession, "components") as persist_result:
            members, sets, assignments = self._prepare(documents)
            singletons = assignments.withColumn("component_id", col("doc_id"))
            roots = connected_components(
                self._connect(_intra_slice_tiles(singletons), sets)
            )
            multi_slice = assignments.filter("slices > 1")
            if not multi_slice.isEmpty():
                labelled = materialize(
                    _with_components(multi_slice, roots, "doc_id"), "crowded"
                )
                new_edges = materialize(
                    self._connect(_cross_component_tiles(labelled), sets), "late-links"
                )
                if not new_edges.isEmpty():
                    roots = connected_components(roots.union(new_edges))
            labelled = _with_components(members, roots, "representative")
            return persist_result(
                labelled.select("doc_id", "n_shingles", "component_id")
            )

    def pairs(self, documents: DataFrame) -> SimilarPairs:
        """Return all similar pairs of distinct sets. Unlike `components`, cost grows per pair."""
        ratio = self._ratio
        with work_tables(documents.sparkSession, "similar-pairs") as persist_result:
            members, sets, assignments = self._prepare(documents)
            sliced = assignments.withColumn("slice", _slice_id(col("slices")))
            tiles = (
                _cross_slice_tiles(sliced, col("slices"))
                .join(sets, "doc_id")
                .groupBy(*_TILE_KEYS)
            )
            schema = "high long, low long, similarity double"
            edges = tiles.applyInArrow(
                lambda rows: find_similar_pairs(rows, ratio), schema
            )
            return SimilarPairs(
                persist_result(members), persist_result(edges.distinct())
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns."""
        duplicates = (
            self.components(documents).filter("doc_id > component_id").select("doc_id")
        )
        rows = deduplicate_by_doc_id(documents)
        return rows.join(
            duplicates, rows["doc_id"] == duplicates["doc_id"], "left_anti"
        )

    def _prepare(self, documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each document's representative, the candidate sets and their cell assignments."""
        corpus = Corpus.of(documents, self.batch_bytes)
        summaries = materialize(
            _summarize_sets(corpus, self.shingle_words, self._ratio), "sets"
        )
        candidates = summaries.filter(col("digest").isNotNull())
        first_aggs = [first(name).alias(name) for name in ("n_shingles", "prefix")]
        distinct_sets = candidates.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), *first_aggs
        )
        distinct_sets = materialize(distinct_sets, "distinct-sets")
        members = salted_join(
            candidates.select("doc_id", "n_shingles", "digest"),
            distinct_sets.selectExpr("digest", "doc_id AS representative"),
            ["digest"],
            "doc_id",
        ).drop("digest")
        singletons = summaries.filter(col("digest").isNull()).select(
            "doc_id", "n_shingles", "doc_id"
        )
        members = materialize(members.union(singletons), "members")
        return (
            members,
            candidates.select("doc_id", "shared"),
            _assign_cells(distinct_sets, self._ratio),
        )

    def _connect(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        ratio, schema = self._ratio, "high long, low long"
        grouped = tiles.join(sets, "doc_id").groupBy(*_TILE_KEYS)
        return grouped.applyInArrow(
            lambda rows: find_component_edges(rows, ratio), schema
        )


def _shingle_sets(
    documents: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct shingles, each document's sorted indices into them, and set sizes."""
    words, word_counts = Texts.of(pc.ascii_lower(documents["text"])).words()
    # Pad short texts to one full shingle with a sentinel hash.
    padded_lengths = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    offsets = arrays.lengths_to_offsets(padded_lengths)
    hashes = np.zeros(offsets[-1], np.uint64)
    hashes[arrays.concat_ranges(offsets[:-1], word_counts)] = words.hashes()
    shingle_counts = np.maximum(padded_lengths - width + 1, 0)
    shingles = arrays.ngram_hashes(hashes, width)[
        arrays.concat_ranges(offsets[:-1], shingle_counts)
    ]
    keys, indices = np.unique(shingles, return_inverse=True)
    entries = np.sort(arrays.lengths_to_segment_ids(shingle_counts) << 32 | indices)
    entries = entries[arrays.run_start_mask(entries)]
    return (
        keys,
        entries & 0xFFFFFFFF,
        np.bincount(entries >> 32, minlength=len(word_counts)),
    )


def _summarize_sets(corpus: Corpus, width: int, threshold: Fraction) -> DataFrame:
    """Compute each set's size, plus the digest, shared shingles and prefix of candidate sets."""
    counter = DistributedCounter.over(corpus.batches)

    def request_counts(batch_id: int, documents: pa.Table) -> pa.Table:
        keys, indices, _ = _shingle_sets(documents, width)
        return counter.ask(batch_id, keys, np.bincount(indices))

    def summarize_batch(
        _batch_id: int, documents: pa.Table, responses: pa.Table
    ) -> pa.Table:
        keys, indices, sizes = _shingle_sets(documents, width)
        frequencies = read_responses(responses)[0][indices]
        offsets = arrays.lengths_to_offsets(sizes)
        shared_counts = np.diff(arrays.lengths_to_offsets(frequencies > 1)[offsets])
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        is_candidate = (sizes > 0) & (shared_counts >= min_overlap)
        digests = [None] * len(sizes)
        prefixes = [None] * len(sizes)
        for row in np.flatnonzero(is_candidate):
            span = slice(offsets[row], offsets[row + 1])
            shingles = keys[indices[span]]
            frequency_order = np.argsort(frequencies[span], kind="stable")
            prefix = frequency_order[
                sizes[row] - shared_counts[row] : sizes[row] - min_overlap[row] + 1
            ]
            digests[row] = xxhash.xxh3_128_digest(shingles)
            prefixes[row] = shingles[prefix].view(np.int64)
        shared_shingles = keys[
            indices[(frequencies > 1) & np.repeat(is_candidate, sizes)]
        ]
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shared": binary_column(
                    shared_shingles,
                    8 * arrays.lengths_to_offsets(shared_counts * is_candidate),
                ),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    return corpus.map_batches_with(
        counter.answers(corpus.map_batches(request_counts, BLOCK_SCHEMA)),
        summarize_batch,
        "doc_id long, n_shingles long, digest binary, shared binary, prefix array<long>",
    )


def _assign_cells(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to its comparison cells (block and band), with each cell's slice count.

    Similar sets are at most one band apart, so each set is also replicated to the band below its
    own, where it is flagged `is_guest`.
    """
    postings = distinct_sets.select(
        "doc_id", "n_shingles", explode("prefix").alias("shingle")
    )
    blocks = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("block"), count("*").alias("sets")
    )
    blocks = materialize(blocks.filter("sets > 1").drop("sets"), "blocks")
    primary_band = floor(log("n_shingles") / (math.log(1 / threshold) + 1e-6))
    assignments = (
        salted_join(postings, blocks, ["shingle"], "doc_id", "inner")
        .select("block", "doc_id", "n_shingles")
        .distinct()
        .withColumn("is_guest", explode(lit([False, True])))
        .withColumn("band", primary_band - col("is_guest").cast("int"))
    )
    assignments = materialize(assignments, "places")
    cells = assignments.groupBy(*_CELL_KEYS).agg(
        _slice_count(lit(True)).alias("slices"),
        ((count("*") > 1) & ~bool_and("is_guest")).alias("has_pairs"),
    )
    cells = cells.filter("has_pairs").drop("has_pairs")
    return materialize(
        salted_join(assignments, cells, _CELL_KEYS, "doc_id", "inner"), "places"
    )


def _slice_count(condition: Column) -> Column:
    """Return the number of slices needed for the sets in a cell that satisfy `condition`."""
    weight = greatest(col("n_shingles"), lit(SLICE_SHINGLES // SLICE_SETS))
    total = F.sum(when(condition, least(weight, lit(SLICE_SHINGLES))).otherwise(0))
    return ceil(total / SLICE_SHINGLES)


def _slice_id(num_slices: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), num_slices)


def _intra_slice_tiles(assignments: DataFrame) -> DataFrame:
    """Build one tile per slice. Each set hashes to up to two slices so that the slices overlap."""
    num_slices = 2 * col("slices") - 1
    slice_ids = array_distinct(
        array(_slice_id(num_slices, 1), _slice_id(num_slices, 2))
    )
    tiles = assignments.withColumn("row_slice", explode(slice_ids))
    return tiles.withColumns({"column_slice": col("row_slice"), "side": lit(0)})


def _cross_slice_tiles(sliced: DataFrame, num_slices: Column) -> DataFrame:
    """Build tiles that pair each set's `slice` with the first `num_slices` slices of its cell."""
    other_slices = explode(sequence(lit(0), num_slices - 1))
    tiles = sliced.filter(num_slices > 0).withColumn("other", other_slices)
    return tiles.withColumns(
        {
            "row_slice": least("slice", "other"),
            "column_slice": greatest("slice", "other"),
            "side": signum(col("slice") - col("other")).cast("int"),
        }
    )


def _cross_component_tiles(assignments: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a cell, except those within its largest component."""
    sizes = assignments.groupBy(*_CELL_KEYS, "component_id").count()
    largest = sizes.groupBy(*_CELL_KEYS).agg(
        F.max(struct("count", "component_id"))["component_id"].alias("largest")
    )
    assignments = materialize(
        salted_join(assignments, largest, _CELL_KEYS, "doc_id"), "crowded"
    )
    outside_largest = col("component_id") != col("largest")
    num_outer = col("outer")
    num_inner = col("inner")
    cells = assignments.groupBy(*_CELL_KEYS).agg(
        _slice_count(outside_largest).alias("outer"),
        _slice_count(~outside_largest).alias("inner"),
    )
    sliced = salted_join(assignments, cells, _CELL_KEYS, "doc_id").withColumn(
        "slice",
        when(outside_largest, _slice_id(num_outer)).otherwise(
            num_outer + _slice_id(num_inner)
        ),
    )
    return _cross_slice_tiles(
        sliced, when(outside_largest, num_outer + num_inner).otherwise(num_outer)
    )


def _with_components(rows: DataFrame, roots: DataFrame, join_key: str) -> DataFrame:
    roots = roots.select(col("high").alias(join_key), col("low").alias("component_id"))
    salt_col = None if join_key == "doc_id" else "doc_id"
    labelled = salted_join(rows, roots, [join_key], salt_col)
    return labelled.withColumn("component_id", coalesce("component_id", join_key))
