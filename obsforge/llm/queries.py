"""Queries that run each corpus operator with production parameters on a directory of tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from obsforge.llm.cluster import repartition_if_small
from obsforge.llm.cross_entropy import CrossEntropyDifference
from obsforge.llm.decontamination import SpacedSeeds
from obsforge.llm.inputs import (
    END_OF_DOCUMENT,
    pseudonym_secret,
    read_table,
    tokenizer_file,
)
from obsforge.llm.jaccard_join import JaccardJoin
from obsforge.llm.language_id import LanguageModel
from obsforge.llm.neighbours import VectorIndex
from obsforge.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from obsforge.llm.pseudonyms import pseudonymise_column
from obsforge.llm.sharding import assign_shards, stored_size, text_digest
from obsforge.llm.substring_dedup import remove_repeated_passages
from obsforge.llm.suffix_array_dedup import remove_repeated_bytes

# Plain DuckDB SQL for the queries with deterministic output, each file named after its query.
SQL_FOLDER = Path(__file__).parent / "sql"


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate 20-word windows, returning each document's word counts and remaining-text hash."""
    result = remove_repeated_passages(read_table(spark, tables, "documents"), window=20)
    return result.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag whether each document contains a benchmark 13-gram, allowing two word substitutions."""
    documents, benchmark = (
        read_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return SpacedSeeds().report(documents, benchmark)


def cross_entropy_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score documents against those labelled high-quality and non-toxic; lower is more similar."""
    targets = read_table(spark, tables, "labels").filter("quality = 1 AND toxic = 0")
    return CrossEntropyDifference().score(
        read_table(spark, tables, "documents"), targets
    )


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, excluding the third marked `held_out` from training."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = LanguageModel.fit(documents.filter(~held_out)).predict(
        spark, col("text")
    )
    return repartition_if_small(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
        prediction["familiarity"].alias("familiarity"),
    )


def pii_pseudonyms(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's pseudonymised text and the spans where PII was replaced."""
    result = pseudonymise_column(spark, col("text"), pseudonym_secret(spark))
    documents = repartition_if_small(read_table(spark, tables, "documents"))
    return documents.select("doc_id", result.alias("result")).select(
        "doc_id",
        "result.text",
        size("result.findings").alias("n_replaced"),
        "result.findings",
    )


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, co-locating identical texts."""
    text = col("text")
    records = read_table(spark, tables, "documents").select(
        "doc_id",
        stored_size(text).alias("size"),
        crc32(coalesce(text, lit(""))).alias("text_crc32"),
        text_digest(text).alias("digest"),
    )
    return assign_shards(records, col("digest"), col("size"), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def suffix_array_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents.

    Returns byte and span counts and a hash of the remaining bytes for each document.
    """
    return remove_repeated_bytes(
        read_table(spark, tables, "documents"), window=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster (4-word shingles, Jaccard threshold 0.85)."""
    join = JaccardJoin(shingle_words=4, threshold=0.85)
    return join.components(read_table(spark, tables, "documents"))


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Search all other vectors for the ten nearest to each vector with an ID divisible by 100."""
    embeddings = read_table(spark, tables, "embeddings")
    return (
        VectorIndex.build(embeddings)
        .search(embeddings.filter("vec_id % 100 = 0"))
        .neighbours
    )


def sequence_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Return each chunk's placement in 2048-token sequences and a checksum of its token IDs."""
    chunks = tokenize_and_chunk(
        read_table(spark, tables, "documents"), tokenizer_file(), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )
