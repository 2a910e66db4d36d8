"""Small synthetic corpora and shared helpers for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "ré", "su", "tö", "na", "Vi", "語"]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "receiver",
    "sender",
    "block",
    "count",
    "row",
    "score",
    "start",
    "size",
    "odd.name",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_words(rng: random.Random, length: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return words


def generate_texts_with_duplicates(
    seed: int = 1, count: int = 120
) -> dict[int, str | None]:
    """Generate texts with exact and near duplicates, shared passages, repetition and edge cases."""
    rng = random.Random(seed)
    passages = [generate_words(rng, length) for length in (8, 19, 20, 21, 60)]
    texts: list[str | None] = []
    for _ in range(count):
        roll = rng.random()
        if texts and roll < 0.15:
            texts.append(rng.choice(texts))
        elif texts and roll < 0.35:
            texts.append(
                " ".join(
                    apply_random_edits(
                        rng, split_words(rng.choice(texts)), rng.randint(1, 3)
                    )
                )
            )
        else:
            words = generate_words(rng, rng.randint(0, 50)) + rng.choice(passages)
            words += generate_words(rng, rng.randint(0, 50))
            texts.append(rng.choice([" ", " ", "\n", " \t "]).join(words))
    texts += [
        None,
        "",
        " \n\t",
        "one",
        "ONE",
        "a b",
        "a\xa0b",
        "\x00" * 70,
        "\x00" * 71,
    ]
    texts += [
        "la " * 21,
        "do re mi " * 40,
        "x" * 3000,
        "x" * 2999 + "y",
        ("w" * 40 + " ") * 25,
    ]
    ids = rng.sample(range(-500, 500), len(texts) - 2) + [-(2**63), 2**63 - 1]
    rng.shuffle(ids)
    return dict(zip(ids, texts))


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_dirty_documents_df(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame with duplicate rows and IDs, null IDs and conflicting columns."""
    sample_rows = list(texts.items())[:5]
    rows = [
        *texts.items(),
        *sample_rows,
        *((doc_id, None) for doc_id, _ in sample_rows),
    ]
    return with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, sample_rows[0][1]), (None, None)])
    )


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into sorted, half-open (start, end) spans."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return list(zip(starts, ends))


def best_fit_bin_sizes(sizes, capacity: int) -> list[int]:
    """Pack items one at a time with best-fit decreasing and return the sorted bin loads."""
    loads: list[int] = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    return sorted(loads)
