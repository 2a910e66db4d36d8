"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, least

from obsforge.llm.arrays import lengths_to_offsets
from obsforge.llm.cluster import repartition_if_small, ship_package
from obsforge.llm.texts import (
    SPACE,
    code_points,
    split_batches,
    lower_case_table,
    chunk_text_column,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2**12
# Caps the size of the broadcast matrix: more languages means fewer hashed features.
MAX_MATRIX_CELLS = 2**24

_CHUNK_BYTES = 2**20
# A task flushes its partial counts once its buffer exceeds this many cells.
_MAX_BUFFERED_CELLS = 2**22
_MULTIPLIER = np.uint32(0x9E3779B1)
# The fraction of a text's n-grams that may be from other languages, e.g. names and quotations.
_FOREIGN_SHARE = 0.05


@dataclass(frozen=True)
class CharacterNgrams:
    """Character n-grams of length 1 to `longest`, hashed to `bits` bits.

    Letters are lowercased, and each run of non-letters is collapsed to a single space.
    """

    longest: int
    bits: int

    @property
    def size(self) -> int:
        """The number of features. The last is reserved for n-grams that cross a text boundary."""
        return 2**self.bits + 1

    def of(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return a sparse feature matrix as column indices per n-gram length, and row offsets."""
        codepoints, lengths = code_points(texts)
        chars = lower_case_table(keep_digits=False).take(codepoints)
        starts = lengths_to_offsets(lengths)[:-1]
        keep_mask = chars != SPACE
        keep_mask[1:] |= chars[:-1] != SPACE
        keep_mask[starts] = True
        chars = chars[keep_mask]
        offsets = lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
        hashes = np.zeros(len(chars), np.uint32)
        column_indices = []
        for shift in range(self.longest):
            hashes = ((hashes ^ hashes >> 15) + np.roll(chars, -shift)) * _MULTIPLIER
            features = (hashes >> (32 - self.bits)).astype(np.intp)
            boundary_indices = offsets[1:, None] - 1 - np.arange(shift)
            features[np.maximum(boundary_indices, offsets[:-1, None])] = self.size - 1
            column_indices.append(features)
        return column_indices, offsets


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log prior and feature log-probabilities for each language."""

    languages: tuple[str, ...]
    ngrams: CharacterNgrams
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        max_ngram: int = 4,
        bits: int = 17,
        smoothing: float = 0.1,
    ) -> LanguageModel:
        """Fit the model on all rows with non-null `text` and `lang`, including duplicates.

        If there are no such rows, the model has no languages. Other columns are ignored.
        """
        ship_package(training_df.sparkSession)
        valid_df = training_df.select(
            col("lang").cast("string"), col("text").cast("string")
        ).dropna()
        doc_counts = dict(
            valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = tuple(sorted(doc_counts))
        max_features = MAX_MATRIX_CELLS // max(len(languages), 1) - 1
        ngrams = CharacterNgrams(max_ngram, min(bits, max_features.bit_length() - 1))
        counts = _count_features(valid_df, languages, ngrams)
        # Features unseen in training do not contribute to any language's score.
        is_seen = counts.any(axis=0)
        is_seen[-1] = False
        smoothed = counts[:, is_seen] + smoothing
        log_probabilities = np.zeros(counts.shape, np.float32)
        log_probabilities[:, is_seen] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        class_counts = np.array([doc_counts[language] for language in languages], float)
        return cls(
            languages,
            ngrams,
            np.log(class_counts / class_counts.sum()),
            log_probabilities,
        )

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the predicted `lang`, its posterior probability (`score`), and its
        probability against a random n-gram baseline (`familiarity`, low for unseen scripts).

        Texts are never truncated. Null texts and texts without letters get `und` with both scores
        zero, as does every text if the model has no languages. Ties are broken by language name.
        """
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("lang string, score double, familiarity double")
        def identify(texts: pa.Array) -> pa.Array:
            chunks = chunk_text_column(texts, _CHUNK_BYTES)
            return pa.concat_arrays(
                [broadcast_model.value.classify(texts[chunk]) for chunk in chunks]
            )

        return identify(text.cast("string"))

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Classify texts by multiplying their sparse feature matrix by the log-probabilities."""
        label_ids = np.full(len(texts), len(self.languages))
        scores = familiarity = np.zeros(len(texts))
        if self.languages:
            column_indices, offsets = self.ngrams.of(texts)
            log_likelihoods = np.zeros((len(self.languages), len(texts)))
            for features in column_indices:
                for total, weights in zip(log_likelihoods, self.log_probabilities):
                    total += np.add.reduceat(
                        weights.take(features), offsets[:-1], dtype=float
                    )
            # Each character is counted once per n-gram length, so rescale to avoid overconfidence.
            log_posterior = (
                log_likelihoods / self.ngrams.longest + self.log_priors[:, None]
            )
            has_letter = np.diff(offsets) > 1
            predicted_ids = log_posterior.argmax(axis=0)
            label_ids[has_letter] = predicted_ids[has_letter]
            scores = has_letter / np.exp(log_posterior - log_posterior.max(axis=0)).sum(
                axis=0
            )
            familiarity = has_letter * self._familiarity(
                column_indices, offsets, predicted_ids
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        fields = {"lang": labels, "score": scores, "familiarity": familiarity}
        return pa.record_batch(fields).to_struct_array()

    def _familiarity(
        self,
        column_indices: list[np.ndarray],
        offsets: np.ndarray,
        language_ids: np.ndarray,
    ) -> np.ndarray:
        """Return each text's probability of being in its given language versus random n-grams."""
        row_starts = np.repeat(language_ids * self.ngrams.size, np.diff(offsets))
        log_odds = sum(
            np.add.reduceat(
                self._log_odds.take(row_starts + features), offsets[:-1], dtype=float
            )
            for features in column_indices
        )
        return np.exp(-np.logaddexp(0, -log_odds / self.ngrams.longest))

    @cached_property
    def _log_odds(self) -> np.ndarray:
        """The log-likelihood ratio of each feature in each language against a uniform baseline."""
        weights = self.log_probabilities
        ratios = np.where(weights < 0, np.exp(weights), 0) * self.ngrams.size
        log_odds = np.log(_FOREIGN_SHARE + (1 - _FOREIGN_SHARE) * ratios)
        # The space and boundary features occur even in empty text, so they do not indicate a script.
        log_odds[:, np.concatenate(self.ngrams.of(pa.array([""]))[0])] = 0
        return log_odds


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows classified as a known (or `wanted`) language with confidence >= `min_score`.

    All columns are preserved. Texts that are null, have no letters or are mostly in an unseen
    script are dropped. If the model has no languages, every text containing a letter is kept.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    prediction = model.predict(documents.sparkSession, col("text"))
    is_allowed = (
        prediction["lang"].isin(*wanted)
        if wanted
        else prediction["lang"] != UNDETERMINED
    )
    confidence = least(prediction["score"], prediction["familiarity"])
    return repartition_if_small(documents).filter(
        is_allowed & (confidence >= min_score)
    )


def _count_features(
    df: DataFrame, languages: tuple[str, ...], ngrams: CharacterNgrams
) -> np.ndarray:
    """Count features per language. Map-side aggregation avoids skew from a dominant language."""

    def flush_counts(buffer: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while buffer:
            language, counts = buffer.popitem()
            features = np.flatnonzero(counts)
            cells = (languages.index(language) * ngrams.size + features).astype(
                np.int32
            )
            yield pa.record_batch({"cell": cells, "n": counts[features]})

    def count_partition(batches):
        buffer: dict[str, np.ndarray] = {}
        for chunk in split_batches(batches, _CHUNK_BYTES):
            for language in chunk["lang"].unique().to_pylist():
                column_indices, _ = ngrams.of(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                )
                counts = np.bincount(
                    np.concatenate(column_indices), minlength=ngrams.size
                )
                buffer[language] = counts + buffer.get(language, 0)
                if len(buffer) * ngrams.size > _MAX_BUFFERED_CELLS:
                    yield from flush_counts(buffer)
        yield from flush_counts(buffer)

    partial_counts = repartition_if_small(df).mapInArrow(
        count_partition, "cell int, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(languages) * ngrams.size)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(len(languages), ngrams.size)
