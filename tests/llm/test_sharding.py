from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, length, lit

from obsforge.llm import queries
from obsforge.llm.balanced_tree import BalancedTree
from obsforge.llm.bin_packing import best_fit_decreasing, pack_balanced_bins, load_of
from obsforge.llm.sharding import assign_shards, stored_size, text_digest, write_shards
from tests.llm import corpora


def validate_and_get_shard_sizes(rows: list, texts: list) -> list[int]:
    """Assert that slots are contiguous and duplicates adjacent, and return sorted shard sizes."""
    slots_by_shard = defaultdict(list)
    positions_by_text = defaultdict(list)
    shard_sizes = Counter()
    for row, text in zip(rows, texts):
        slots_by_shard[row.shard].append(row.slot)
        positions_by_text[text or ""].append((row.shard, row.slot))
        shard_sizes[row.shard] += len((text or "").encode()) + 16
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        max(positions) == (min(positions)[0], min(positions)[1] + len(positions) - 1)
        for positions in positions_by_text.values()
    )
    assert sorted(shard_sizes) == list(range(len(shard_sizes)))
    return sorted(shard_sizes.values())


@given(st.lists(st.integers(0, 60)), st.integers(0, 60))
def test_tree_behaves_as_ordered_set_and_stays_balanced(toggled_keys, lower_bound):
    tree, expected_keys = BalancedTree(), set()
    for key in [*range(40), *toggled_keys]:
        (tree.remove if key in expected_keys else tree.add)(key)
        expected_keys ^= {key}
        assert tree.at_least(lower_bound) == min(
            (key for key in expected_keys if key >= lower_bound), default=None
        )
        assert tree.height <= 1.45 * math.log2(len(expected_keys) + 2)


@given(st.lists(st.integers(1, 40)), st.integers(1, 60))
def test_histogram_packing_matches_reference_best_fit(sizes, capacity):
    bins = best_fit_decreasing(Counter(sizes), capacity)
    assert sum(bins, Counter()) == Counter(sizes)
    assert sorted(map(load_of, bins)) == corpora.best_fit_bin_sizes(sizes, capacity)


@settings(deadline=None)
@given(st.lists(st.integers(1, 500)), st.integers(1, 12))
def test_bin_imbalance_is_bounded_by_largest_item_in_fullest_bin(sizes, num_bins):
    bins = pack_balanced_bins(Counter(sizes), num_bins)
    assert len(bins) == num_bins and sum(bins, Counter()) == Counter(sizes)
    fullest_bin = max(bins, key=load_of)
    assert load_of(fullest_bin) - min(map(load_of, bins)) <= max(fullest_bin, default=0)


def test_oversized_group_does_not_skew_remaining_bins():
    loads = sorted(
        map(load_of, pack_balanced_bins({10**15: 1, 3000: 10**10, 17: 10**9}, 40))
    )
    assert loads[-1] == 10**15 and loads[-2] - loads[0] <= 3000


def test_fixed_capacity_matches_best_fit_decreasing_on_dirty_input(
    spark, no_broadcast, tmp_path
):
    texts = corpora.generate_texts_with_duplicates() | {9000: "long " * 200_000}
    documents_df = corpora.make_dirty_documents_df(spark, texts).withColumn(
        "shard", lit("old")
    )
    assigned_df = assign_shards(
        documents_df, text_digest(col("text")), stored_size(col("text")), capacity=4000
    )
    assert assigned_df.columns == [*documents_df.columns, "slot"]
    rows = assigned_df.collect()
    group_sizes = Counter()
    for row in documents_df.collect():
        group_sizes[row.text or ""] += len((row.text or "").encode()) + 16
    shard_sizes = validate_and_get_shard_sizes(rows, [row.text for row in rows])
    assert shard_sizes == corpora.best_fit_bin_sizes(group_sizes.values(), 4000)
    write_shards(assigned_df, str(tmp_path / "shards"))
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert len(slots_per_file) == len(shard_sizes) and all(
        slots == list(range(len(slots))) for slots in slots_per_file
    )


def test_large_shard_is_split_into_ordered_part_files(spark, tmp_path):
    assigned_df = spark.range(0, 260, 1, 4).selectExpr(
        "int(id DIV 250) AS shard", "id % 250 AS slot"
    )
    write_shards(
        assigned_df.orderBy(desc("slot")), str(tmp_path / "shards"), rows_per_file=100
    )
    files = sorted(tmp_path.rglob("*.parquet"))
    expected_parts = [range(100), range(100, 200), range(200, 250), range(10)]
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        list(p) for p in expected_parts
    ]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: None, 3: "a"}])
def test_fewer_groups_than_shards_with_null_groups_and_sizes(spark, texts):
    documents_df = corpora.make_documents_df(spark, texts)
    rows = assign_shards(documents_df, col("text"), length("text"), shards=40).collect()
    assert len(rows) == len(texts)
    assert len(validate_and_get_shard_sizes(rows, [row.text for row in rows])) == len(
        set(texts.values())
    )


def test_query_produces_forty_balanced_shards(spark, tables, stored_texts):
    rows_by_id = corpora.collect_by_id(queries.balanced_shards(spark, tables))
    for doc_id, text in stored_texts.items():
        text_bytes = text.encode()
        assert rows_by_id[doc_id][1:4] == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
            "bytes",
        )
    shard_sizes = validate_and_get_shard_sizes(
        list(rows_by_id.values()), [stored_texts[doc_id] for doc_id in rows_by_id]
    )
    assert len(shard_sizes) == 40 and shard_sizes[-1] <= 1.01 * shard_sizes[0]
