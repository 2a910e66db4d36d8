"""Pack tokenized documents into training sequences using best-fit decreasing.

Only documents longer than a sequence are split, into full-length chunks plus a remainder. Packing
is global across the corpus: the plan is computed from the histogram of chunk lengths, then Spark
ranks the chunks by descending length and uses each rank to look up a placement in the plan.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    make_valid_utf8,
    rpad,
    struct,
)

from obsforge.llm import arrays
from obsforge.llm.cluster import (
    repartition_if_small,
    materialize,
    ship_package,
    work_tables,
)
from obsforge.llm.corpus import BATCH_BYTES, select_id_and_text, deduplicate_by_doc_id
from obsforge.llm.texts import binary_column, split_batches
from obsforge.llm.tokenizing import get_encoder
from obsforge.llm.window_fitting import Placement, fit_windows
from obsforge.operators.ordering import number_rows

SEQUENCE_TOKENS = 2048
_TOKEN_DTYPE = np.dtype("<u4")


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into chunks of up to `window` tokens.

    Returns one row per chunk with `doc_id`, `start`, `length`, `doc_tokens` and `ids` (binary,
    little-endian uint32). The tokenizer file is read on the driver and broadcast to the executors.

    Null or empty text yields a single chunk containing only `eos_id`. Text is never truncated.
    Rows with a null ID are dropped, duplicate IDs keep the lexicographically greatest text, and
    other columns are ignored. Empty input produces an empty DataFrame.
    """
    if window < 1:
        raise ValueError("window must be at least one token")
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def chunk_batches(batches):
        for batch in split_batches(batches, BATCH_BYTES):
            ids, counts = get_encoder(tokenizer_bc.value).encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_id)
            doc_tokens = counts.astype(np.int64) + 1
            doc_indices, starts, lengths = arrays.split_segments(doc_tokens, window)
            byte_offsets = _TOKEN_DTYPE.itemsize * arrays.lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": binary_column(ids.astype(_TOKEN_DTYPE), byte_offsets),
                }
            )

    deduped = repartition_if_small(deduplicate_by_doc_id(select_id_and_text(documents)))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return deduped.withColumn("text", make_valid_utf8("text")).mapInArrow(
        chunk_batches, schema
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, both zero-based with no gaps.

    Requires `doc_id`, `start` and `length`, as produced by `tokenize_and_chunk`. Existing
    `sequence_id` and `offset` columns are replaced; all others are preserved. Ties in length are
    broken by `doc_id` and `start`.
    """
    spark = chunks.sparkSession
    ship_package(spark)
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    histogram = dict(chunks.groupBy("length").count().limit(window + 1).collect())
    if not histogram.keys() <= set(range(1, window + 1)):
        raise ValueError(f"pieces must have from 1 to {window} tokens")
    placements = np.array(fit_windows(histogram, window), np.int64)
    plan_bc = spark.sparkContext.broadcast(
        placements.reshape(-1, len(Placement._fields)).T
    )

    @arrow_udf("sequence_id long, offset long")
    def lookup_placement(ranks: pa.Array) -> pa.Array:
        plan = Placement(*plan_bc.value)
        rank_offsets = arrays.lengths_to_offsets(plan.windows * plan.each)
        idx = np.searchsorted(rank_offsets, ranks.to_numpy()) - 1
        windows, slots = np.divmod(
            ranks.to_numpy() - 1 - rank_offsets[idx], plan.each[idx]
        )
        fields = [
            plan.first_window[idx] + windows,
            plan.offset[idx] + slots * plan.length[idx],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    with work_tables(spark, "places") as persist:
        lengths = chunks.select("doc_id", "start", "length")
        ranked = number_rows(lengths, [desc("length"), "doc_id", "start"], "turn")
        assigned = ranked.select(
            "doc_id", "start", lookup_placement("turn").alias("place")
        )
        return chunks.join(
            persist(assigned.select("doc_id", "start", "place.*")), ["doc_id", "start"]
        )


def assemble_sequences(
    assigned: DataFrame, pad_id: int, window: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids` padded to `window`, `n_tokens` before
    padding, and the `doc_ids` and `offsets` of its chunks for building attention masks.
    """
    chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    grouped = assigned.groupBy("sequence_id").agg(
        chunks, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = rpad(
        ids,
        window * _TOKEN_DTYPE.itemsize,
        lit(np.array(pad_id, _TOKEN_DTYPE).tobytes()),
    )
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
