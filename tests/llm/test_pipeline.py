from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from obsforge.llm.inputs import tokenizer_file
from tests.llm import corpora

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Fake address used only for testing.
EMAIL_ADDRESS = "jo.doe7@example.com"


def write_tables(
    spark, output_dir, rows: list[tuple], benchmark_texts: list[str]
) -> str:
    documents_df = corpora.with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    documents_df.write.parquet(f"{output_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        list(enumerate(benchmark_texts)), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    base_words, long_words, short_words, benchmark_words = (
        corpora.generate_words(rng, length) for length in (200, 3000, 50, 20)
    )
    words_by_id = {
        1: base_words,
        2: base_words,
        3: corpora.apply_random_edits(rng, base_words, 2),
        4: long_words,
        5: corpora.generate_words(rng, 50)
        + corpora.apply_random_edits(rng, benchmark_words, 1),
        6: [*short_words, EMAIL_ADDRESS],
        7: ["123", "!!!"],
        8: [],
    }
    rows = [
        (doc_id, " ".join(words), "xx", None, None)
        for doc_id, words in words_by_id.items()
    ]
    rows += [rows[3], (9, None, None, None, None), (None, "kalo mika", None, "web", 9)]
    chunks_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, [" ".join(benchmark_words)])
    )
    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for chunk in sorted(chunks_df.collect()):
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    actual = {
        doc_id: tokenizer.decode(token_ids[:-1]).split()
        for doc_id, token_ids in tokens_by_doc.items()
    }
    pseudonym = actual[6].pop()
    assert actual == {1: base_words, 4: long_words, 6: short_words}
    assert pseudonym != EMAIL_ADDRESS and len(pseudonym) == len(EMAIL_ADDRESS)


@pytest.mark.parametrize("rows", [[], [(None,) * 5, (1, None, None, None, None)] * 2])
def test_stages_handle_empty_or_null_input_and_preserve_schema(spark, tmp_path, rows):
    tables = write_tables(spark, tmp_path, rows, [])
    documents_df = spark.read.parquet(f"{tables}/documents.parquet")
    results = [
        stage(spark, documents_df, tables) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == documents_df.dtypes for df in results[:-1])
    assert [len(df.collect()) for df in results] == (
        [0, 1, 1, 4, 1] if rows else [0] * 5
    )
