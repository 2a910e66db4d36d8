from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from obsforge.llm import queries
from obsforge.llm.inputs import read_table
from obsforge.llm.language_id import LanguageModel, filter_by_language
from tests.llm import corpora

SCHEMA = "doc_id long, text string, lang string"
# Training data for two synthetic languages.
LABELLED_ROWS = [
    (1, "kala mika loka, Kami lomi!", "ka"),
    (2, "kaka milo 42 lola", "ka"),
    (2, "kaka milo 42 lola", "ka"),
    (3, "Züße ßüze zezü\nüßé", "zu"),
    (4, "züzü zeze", None),
    (None, None, "xx"),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        corpora.with_conflicting_columns(spark.createDataFrame(LABELLED_ROWS, SCHEMA))
    )


def ngrams(text: str) -> list[str]:
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return [
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    ]


def test_scores_match_reference_naive_bayes(model):
    counts = {"ka": Counter(), "zu": Counter()}
    for _, text, language in LABELLED_ROWS[:4]:
        counts[language].update(ngrams(text))
    vocab = counts["ka"] + counts["zu"]
    texts = ["mi zü", "Ka-ze", "qqq", "lo ße ze"]
    for text, prediction in zip(texts, model.classify(pa.array(texts)).to_pylist()):
        scores = {
            language: prior
            * math.prod(
                (counts[language][ngram] + 0.1)
                / (counts[language].total() + 0.1 * len(vocab))
                for ngram in ngrams(text)
                if ngram in vocab
            )
            ** 0.25
            for language, prior in (("ka", 3), ("zu", 1))
        }
        assert prediction["lang"] == max(scores, key=scores.get)
        assert prediction["score"] == pytest.approx(
            max(scores.values()) / sum(scores.values()), rel=1e-5
        )
        lang_counts = counts[prediction["lang"]]
        probs = {
            ngram: (lang_counts[ngram] + 0.1) / (lang_counts.total() + 0.1 * len(vocab))
            for ngram in vocab
        }
        letter_ngrams = (ngram for ngram in ngrams(text) if ngram != " ")
        ratios = (
            0.05 + 0.95 * probs.get(ngram, 0) * (2**17 + 1) for ngram in letter_ngrams
        )
        assert prediction["familiarity"] == pytest.approx(
            1 / (1 + math.prod(ratios) ** -0.25), rel=1e-5
        )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    texts = {
        1: None,
        2: "",
        3: "12 ² ½ _ !",
        4: "kala " * 100_000 + "züße " * 400_000,
        5: "語",
    }
    prediction = model.predict(spark, col("text")).alias("found")
    rows = corpora.collect_by_id(
        corpora.make_documents_df(spark, texts).select("doc_id", prediction)
    )
    assert [rows[doc_id].found for doc_id in (1, 2, 3, 4)] == [("und", 0, 0)] * 3 + [
        ("zu", 1, 1)
    ]
    assert rows[5].found.lang in model.languages == ("ka", "zu")


def test_filter_preserves_matching_rows_and_all_columns(spark, model):
    documents_df = corpora.with_conflicting_columns(
        spark.createDataFrame(LABELLED_ROWS, SCHEMA)
    )
    filtered_df = filter_by_language(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 2, 3, 4]
    assert corpora.collect_by_id(
        filter_by_language(documents_df, model, wanted=("zu",))
    ).keys() == {3, 4}


def test_filter_drops_unseen_scripts_but_keeps_mixed_script_text(spark, model):
    cyrillic_text = "совсем другой язык"
    texts = {
        1: cyrillic_text,
        2: "語",
        3: "完全に別の言語" * 50,
        4: f"kala mika {cyrillic_text} loka kami lomi",
    }
    assert corpora.collect_by_id(
        filter_by_language(corpora.make_documents_df(spark, texts), model)
    ).keys() == {4}


def test_large_model_familiarity_is_high_for_held_out_text_and_low_for_unseen_scripts(
    spark, tables
):
    documents_df = read_table(spark, tables, "documents")
    large_model = LanguageModel.fit(documents_df.filter("doc_id % 2 = 0"))
    held_out_texts = (
        documents_df.filter("doc_id % 2 = 1").toArrow()["text"].combine_chunks()
    )
    assert (
        large_model.classify(held_out_texts).field("familiarity").to_numpy() >= 0.5
    ).mean() >= 0.99
    unseen_script_texts = pa.array(
        ["совсем другой язык", "完全に別の言語", "μια εντελώς άλλη γλώσσα"]
    )
    assert (
        large_model.classify(unseen_script_texts).field("familiarity").to_numpy().max()
        < 0.01
    )


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel.fit(
        spark.createDataFrame([(1, "same", "b"), (2, "same", "a")], SCHEMA)
    )
    (prediction,) = tied_model.classify(pa.array(["same"])).to_pylist()
    assert prediction == {"lang": "a", "score": 0.5, "familiarity": pytest.approx(1)}


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    untrained_model = LanguageModel.fit(spark.createDataFrame([], SCHEMA))
    (prediction,) = untrained_model.classify(pa.array(["kala"])).to_pylist()
    assert prediction == {"lang": "und", "score": 0.0, "familiarity": 0.0}
    documents_df = corpora.make_documents_df(spark, {1: "kala", 2: "12", 3: None})
    assert corpora.collect_by_id(
        filter_by_language(documents_df, untrained_model)
    ).keys() == {1}


def test_query_is_accurate_on_held_out_documents(spark, tables):
    predictions = corpora.collect_by_id(queries.language_id(spark, tables))
    labels = dict(
        read_table(spark, tables, "documents").select("doc_id", "lang").collect()
    )
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert predictions.keys() == labels.keys()
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    assert sum(
        predictions[i].lang_pred == labels[i] for i in held_out_ids
    ) >= 0.97 * len(held_out_ids)
    assert all(0 <= row.score <= 1 for row in predictions.values())
