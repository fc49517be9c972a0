"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text, pre-aggregating within each task before Spark sums the counts.
Feature hashing makes the model size independent of the corpus size, so the model is broadcast and scoring needs no
shuffle.

When only the trained languages are compared, any long text gets a near-certain prediction. A noise class with a
uniform n-gram distribution is therefore added to detect texts in languages that were absent from training.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from titlemill.errors import SettingsError
from titlemill.llm.batches import (
    make_batch_udf,
    map_batches,
    lengths_to_offsets,
    iter_slices,
)
from titlemill.llm.columns import with_struct_fields

UNDETERMINED = "und"

_RESULT_FIELDS = {"lang_pred": "string", "score": "double", "known": "double"}
_MAX_MODEL_BYTES = 128 << 20
_WINDOW_CHARACTERS = 1 << 16
# Multiplicative hashing constant: an odd number close to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercased character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def sparse_rows(
        self, texts: pa.StringArray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the n-gram count matrix in compressed sparse row (CSR) form, one character window at a time.

        Each tuple holds the index of the window's first text, each text's start offset in the window, and the buckets
        of the n-grams ending at each character, one row per n-gram length. A long text can span multiple windows.
        """
        # Padding prevents n-grams from crossing text boundaries.
        padding = " " * (self.longest - 1)
        padded = [
            text + padding + " "
            for text in pc.utf8_lower(texts.fill_null("")).to_pylist()
        ]
        offsets = lengths_to_offsets([len(text) for text in padded])
        joined = padding + "".join(padded)
        for start in range(0, offsets[-1], _WINDOW_CHARACTERS):
            end = min(start + _WINDOW_CHARACTERS, offsets[-1])
            code_points = np.frombuffer(
                joined[start : end + len(padding)].encode("utf-32-le"), "<u4"
            )
            hashes = np.ones(end - start, np.uint32)
            buckets = np.empty((self.longest, end - start), np.intp)
            for lag in range(self.longest):
                hashes = (
                    hashes
                    ^ hashes >> 15
                    ^ code_points[len(padding) - lag :][: end - start]
                ) * _HASH_MULTIPLIER
                buckets[lag] = hashes >> 32 - self.bits
            start_row = np.searchsorted(offsets, start, "right") - 1
            end_row = np.searchsorted(offsets, end)
            yield start_row, np.maximum(offsets[start_row:end_row] - start, 0), buckets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes log priors and a bucket-by-language log-likelihood matrix. The last class is noise."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        labels, (scores, known_probs) = np.full(
            len(texts), UNDETERMINED, object
        ), np.zeros((2, len(texts)))
        if self.languages:
            has_letter = pc.match_substring_regex(
                texts.fill_null(""), r"\p{L}"
            ).to_numpy(zero_copy_only=False)
            logits, noise_logits = np.hsplit(self._evidence(texts)[has_letter], [-1])
            labels[has_letter] = np.array(self.languages, object)[logits.argmax(axis=1)]
            scores[has_letter] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
            known_probs[has_letter] = np.exp(
                -np.logaddexp(
                    0, noise_logits[:, 0] - np.logaddexp.reduce(logits, axis=1)
                )
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores, known_probs], list(_RESULT_FIELDS)
        )

    def _evidence(self, texts: pa.StringArray) -> np.ndarray:
        totals = np.zeros((len(texts), len(self.log_priors)))
        for start_row, offsets, buckets in self.hasher.sparse_rows(texts):
            char_scores = sum(
                self.log_likelihoods.take(bucket_ids, axis=0) for bucket_ids in buckets
            )
            totals[start_row : start_row + len(offsets)] += np.add.reduceat(
                char_scores, offsets, dtype=np.float64
            )
        # Average over n-gram lengths: they cover the same characters, so summing would overcount the evidence.
        return self.log_priors + totals / self.hasher.longest


def train_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every row with non-null ``text`` and ``lang``, including duplicate rows.

    If there are no such rows, the model has no languages. Raises ``SettingsError`` rather than dropping languages if
    they don't fit in a 128 MB model. The limit is 256 with the default hasher and doubles for each hash bit removed.
    """
    labelled_df = docs.select("lang", "text").dropna()
    max_languages = _MAX_MODEL_BYTES // (4 << hasher.bits)
    doc_counts = dict(labelled_df.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise SettingsError(
            f"A model with {hasher.bits} hash bits holds at most {max_languages} languages"
        )
    languages = tuple(sorted(doc_counts))

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(1 << hasher.bits, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for _, _, buckets in hasher.sparse_rows(texts):
                        counts_by_language[language] += np.bincount(
                            buckets.ravel(), minlength=1 << hasher.bits
                        )
        for language, bucket_counts in counts_by_language.items():
            seen = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": seen * len(languages) + languages.index(language),
                    "n": bucket_counts[seen],
                }
            )

    cells = (
        map_batches(labelled_df, count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((1 << hasher.bits, len(languages)), np.float32)
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()

    # Skip buckets unseen in every language: they carry no signal, and smoothing them would favor the language with the
    # least training text.
    seen = counts.any(axis=1)
    smoothed = counts[seen] + smoothing
    counts[seen] = np.log(smoothed / smoothed.sum(axis=0, dtype=np.float64))
    # Unseen buckets are evidence for the noise class, with a weight that grows with the amount of training text.
    unseen_weight = np.log1p(cells["n"].to_numpy().sum() / (smoothing * len(counts)))
    noise_weights = np.where(seen, -np.log(len(counts)), unseen_weight).astype(
        np.float32
    )
    class_counts = np.array([*map(doc_counts.get, languages), 1])
    return LanguageModel(
        hasher,
        languages,
        np.log(class_counts / class_counts.sum()),
        np.column_stack((counts, noise_weights)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its probability.

    ``score`` is normalized over the trained languages; ``known`` is the probability that the text is in any of them.
    Null texts and texts without letters get ``und`` with both values 0, as do all texts if the model has no languages.
    Ties are broken by language name. Rows are scored independently, and no other column is read.
    """
    return with_struct_fields(
        docs, _prediction_column(docs.sparkSession, model), list(_RESULT_FIELDS)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows, unchanged, whose language confidence (``score * known``) is at least ``min_score``.

    Drops null texts, texts without letters and texts in none of the trained languages. If the model has no languages,
    every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = docs.select(
        struct("*").alias("row"),
        _prediction_column(docs.sparkSession, model).alias("found"),
    )
    score = col("found.score")
    return scored_df.filter(
        (score > 0) & (score * col("found.known") >= min_score)
    ).select("row.*")


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    # Broadcast plain arrays because executors may not be able to import this module.
    broadcast_matrix = spark.sparkContext.broadcast(model.log_likelihoods)
    model_args = model.hasher, model.languages, model.log_priors
    result_type = ", ".join(map(" ".join, _RESULT_FIELDS.items()))
    return make_batch_udf(
        spark,
        lambda: LanguageModel(*model_args, broadcast_matrix.value).predict,
        result_type,
    )("text")
