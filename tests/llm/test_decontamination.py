from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from obsforge.llm import bloom, queries
from obsforge.llm.decontamination import SpacedSeeds
from obsforge.llm.inputs import read_table
from tests.llm import corpora

ITEMS_SCHEMA = "item_id long, text string"


def windows(text: str | None, length: int) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def brute_force_matches(texts: dict, items: dict) -> list[tuple]:
    item_id_by_passage = {}
    for item_id in sorted(items, reverse=True):
        if (length := min(len(windows(items[item_id], 1)), 13)) >= 8:
            item_id_by_passage |= dict.fromkeys(
                windows(items[item_id], length), item_id
            )
    matches = defaultdict(list)
    for doc_id, text in texts.items():
        windows_by_length = {length: windows(text, length) for length in range(8, 14)}
        for passage, item_id in item_id_by_passage.items():
            for start, window in enumerate(windows_by_length[len(passage)]):
                mismatches = sum(a != b for a, b in zip(window, passage))
                if mismatches <= 2 * len(passage) // 13:
                    matches[doc_id, item_id].append(
                        (start, mismatches, start + len(passage))
                    )
    return sorted(
        (*key, len(set(starts)), min(mismatches), min(starts), max(ends))
        for key, (starts, mismatches, ends) in (
            (key, zip(*group)) for key, group in matches.items()
        )
    )


def make_contaminated_corpus() -> tuple[dict, dict]:
    rng = random.Random(1)
    lengths = [30, 20, 13, 12, 8, 7]
    items = {
        item_id: corpora.generate_words(rng, length)
        for item_id, length in enumerate(lengths)
    }
    texts = {
        100: None,
        101: "",
        102: " ".join(items[0][:6]),
        103: " ".join(items[0][6:13]),
    }
    for doc_id in range(80):
        passage = corpora.apply_random_edits(rng, rng.choice(items), rng.randint(0, 5))
        words = corpora.generate_words(rng, rng.randint(0, 20)) + passage
        text = rng.choice([" ", ", ", "\n"]).join(
            words + corpora.generate_words(rng, rng.randint(0, 20))
        )
        texts[doc_id] = text.upper() if doc_id % 7 == 0 else text
    items = {item_id: " ".join(words) for item_id, words in items.items()}
    return texts, items | {10: None, 11: "", 12: items[1]}


@pytest.mark.parametrize(
    ("window", "substitutions"), [(13, 2), (13, 0), (16, 4), (9, 3)]
)
def test_at_least_one_mask_avoids_all_substituted_positions(window, substitutions):
    masks = [
        {*first, *second}
        for first, second in SpacedSeeds(window, substitutions).masks(window)
    ]
    for substituted_positions in combinations(range(window), substitutions):
        assert any(mask.isdisjoint(substituted_positions) for mask in masks)


def test_overlaps_match_brute_force_on_dirty_input(spark):
    texts, items = make_contaminated_corpus()
    benchmark_df = corpora.with_conflicting_columns(
        spark.createDataFrame(list(items.items()) * 2, ITEMS_SCHEMA)
    )
    documents_df = corpora.make_dirty_documents_df(spark, texts)
    expected = brute_force_matches(texts, items)
    assert (
        sorted(SpacedSeeds().overlaps(documents_df, benchmark_df).collect()) == expected
    )
    assert {row[3] for row in expected} == {0, 1, 2}
    clean_df = SpacedSeeds().decontaminate(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert corpora.collect_by_id(clean_df).keys() == texts.keys() - {
        row[0] for row in expected
    }


def test_overlaps_match_brute_force_with_saturated_bloom_filter_and_shuffle_join(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BITS", 64)
    texts, items = make_contaminated_corpus()
    benchmark_df = spark.createDataFrame(list(items.items()), ITEMS_SCHEMA)
    overlaps_df = SpacedSeeds().overlaps(
        corpora.make_documents_df(spark, texts), benchmark_df
    )
    assert sorted(overlaps_df.collect()) == brute_force_matches(texts, items)


def test_detects_item_with_null_id_at_end_of_long_text(spark):
    item = " ".join(f"leak{i}" for i in range(13))
    documents_df = corpora.make_documents_df(
        spark, {1: "filler " * 300_000 + item, 2: "filler"}
    )
    report_df = SpacedSeeds().report(
        documents_df, spark.createDataFrame([(None, item)], ITEMS_SCHEMA)
    )
    assert sorted(report_df.collect()) == [
        (1, True, 1, 1, None),
        (2, False, 0, 0, None),
    ]


@pytest.mark.parametrize("texts", [{}, {1: "some words"}])
def test_report_handles_empty_tables(spark, texts):
    report_df = SpacedSeeds().report(
        corpora.make_documents_df(spark, texts), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert report_df.collect() == [(doc_id, False, 0, 0, None) for doc_id in texts]


def test_query_flags_all_verbatim_leaks_and_no_unrelated_documents(
    spark, tables, stored_texts
):
    items = [row.text for row in read_table(spark, tables, "benchmark").collect()]

    def find_overlapping_ids(length: int) -> set[int]:
        benchmark_windows = {
            window for item in items for window in windows(item, length)
        }
        return {
            i
            for i, text in stored_texts.items()
            if benchmark_windows.intersection(windows(text, length))
        }

    report = corpora.collect_by_id(queries.benchmark_decontamination(spark, tables))
    assert report.keys() == stored_texts.keys()
    # A 13-word window with two substitutions still has at least four consecutive matching words.
    assert (
        set()
        < find_overlapping_ids(13)
        <= {i for i in report if report[i].contaminated}
        <= find_overlapping_ids(4)
    )
