"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of name. Every stage accepts an
empty DataFrame, and no stage truncates text.

    python corpus_pipeline.py run --sf-dir <folder of tables> --save <new folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from obsforge.cli import main
from obsforge.llm.cluster import materialize, work_tables
from obsforge.llm.decontamination import SpacedSeeds
from obsforge.llm.inputs import (
    END_OF_DOCUMENT,
    pseudonym_secret,
    read_table,
    tokenizer_file,
)
from obsforge.llm.jaccard_join import JaccardJoin
from obsforge.llm.language_id import LanguageModel, filter_by_language
from obsforge.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from obsforge.llm.pseudonyms import pseudonymise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and drop texts that clearly match no class.

    Null texts and texts with no letters are dropped. The same filter applies to unlabelled rows.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on 5-word shingles at Jaccard threshold 0.8, keeping each cluster's smallest id.

    Rows with null or duplicate ids are also dropped, so ids are unique in downstream stages.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the `benchmark` table. Keep null and empty texts."""
    return SpacedSeeds().decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows and nulls and keeping `n_chars` in sync."""
    return pseudonymise(docs, pseudonym_secret(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2048-token sequence.

    Null or empty text yields a one-token chunk. `assemble_sequences` concatenates and pads chunks.
    """
    return assign_chunks_to_sequences(
        tokenize_and_chunk(docs, tokenizer_file(), END_OF_DOCUMENT)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_pseudonyms", replace_personal_data),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with work_tables(spark, "pipeline") as persist_result:
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return persist_result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    sys.exit(main(offered={"run": run}))
