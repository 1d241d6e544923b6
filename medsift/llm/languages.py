"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from medsift.llm.arrays import lengths_to_offsets, sum_by_row
from medsift.llm.tasks import (
    BATCH_BYTES,
    prepare_arrow_schema,
    map_slices,
    slice_batch,
    select_texts,
)

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 * 1024 * 1024

_SPACE = 0x20
_SCORING_BATCH_BYTES = 512 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities with one row per language and one column per hash bucket.

    An extra last column of zeros serves as the bucket for ignored n-grams.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_ngram: int
    bucket_bits: int


def fit_language_model(
    labelled_docs: DataFrame,
    longest_ngram: int = 3,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on all rows with non-null ``text`` and ``lang``.

    Texts are lowercased and non-letters are replaced with spaces. Each task pre-aggregates its
    counts, so the collected data is bounded by the model size, capped at ``MAX_MODEL_BYTES``.
    """
    training_df = labelled_docs.select(
        "lang", make_valid_utf8("text").alias("text")
    ).dropna()
    max_languages = MAX_MODEL_BYTES // (8 << bucket_bits)
    doc_counts = dict(
        training_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"More than {max_languages} languages need fewer bucket_bits.")
    languages = list(doc_counts)
    n_buckets = 1 << bucket_bits
    schema = "language int, bucket int, count long"
    arrow_schema = prepare_arrow_schema(training_df.sparkSession, schema)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_buckets + 1, np.int64))
        for chunk in (
            chunk
            for batch in batches
            for chunk in slice_batch(batch, "text", BATCH_BYTES)
        ):
            for language, group in chunk.to_pandas().groupby("lang")["text"]:
                features, _ = _extract_features(
                    group.tolist(), longest_ngram, bucket_bits
                )
                totals[language] += np.bincount(
                    features.ravel(), minlength=n_buckets + 1
                )
        for language, counts in totals.items():
            seen_buckets = np.flatnonzero(counts[:-1])
            columns = [
                np.full(len(seen_buckets), languages.index(language)),
                seen_buckets,
                counts[seen_buckets],
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    counts_df = (
        training_df.mapInArrow(count_ngrams, schema)
        .groupBy("language", "bucket")
        .sum("count")
    )
    language, bucket, count = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    counts = np.zeros((len(languages), n_buckets))
    counts[language, bucket] = count
    # Ignore buckets unseen in training: they carry no signal and would favour the smallest language.
    known_buckets = np.flatnonzero(counts.any(axis=0))
    smoothed = counts[:, known_buckets] + smoothing
    log_likelihoods = np.zeros((len(languages), n_buckets + 1), np.float32)
    log_likelihoods[:, known_buckets] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    priors = np.array(list(doc_counts.values()), float)
    log_priors = np.log(priors / priors.sum())
    return LanguageModel(
        languages, log_priors, log_likelihoods, longest_ngram, bucket_bits
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the full text's predicted language ``lang_pred`` and posterior ``score``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties are broken alphabetically. Rows are scored independently, so ids may be null or
    duplicated. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *_predict(broadcast_model.value, batch["text"].to_pylist()),
        ]

    schema = "doc_id long, lang_pred string, score double"
    return map_slices(
        select_texts(docs), score_batch, schema, size=_SCORING_BATCH_BYTES
    )


def _predict(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    if not model.languages:
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    features, offsets = _extract_features(texts, model.longest_ngram, model.bucket_bits)
    # Multiply the sparse document-by-bucket matrix by the model's dense weight matrix.
    scores = np.tile(model.log_priors[:, None], len(texts))
    for buckets in features:
        buckets = buckets.astype(np.intp)
        for score, weights in zip(scores, model.log_likelihoods):
            score += sum_by_row(weights[buckets], offsets, np.float64)
    posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
    has_letter = sum_by_row(features[0] < 1 << model.bucket_bits, offsets) > 0
    predictions = np.array(model.languages, object)[scores.argmax(axis=0)]
    return np.where(has_letter, predictions, UNDETERMINED), posterior * has_letter


def _extract_features(
    texts: list[str], longest_ngram: int, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets per n-gram length and the row offsets, in CSR format."""
    padding = " " * longest_ngram
    encoded = padding.join(["", *texts, padding]).encode("utf-32-le")
    letters = _build_lowercase_table()[np.frombuffer(encoded, np.uint32)][1:]
    offsets = lengths_to_offsets([len(text) + longest_ngram for text in texts])
    features = np.empty((longest_ngram, offsets[-1]), np.uint32)
    hashes = np.zeros(offsets[-1], np.uint32)
    is_blank = np.ones(offsets[-1], bool)
    for i, buckets in enumerate(features):
        letter = letters[i : i + offsets[-1]]
        hashes ^= hashes >> 15
        hashes += letter
        hashes *= np.uint32(0x9E3779B1)
        is_blank &= letter == _SPACE
        np.maximum(
            hashes >> 32 - bucket_bits,
            is_blank * np.uint32(1 << bucket_bits),
            out=buckets,
        )
    return features, offsets


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and the rest to a space."""
    table = np.full(0x110000, _SPACE, np.uint32)
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    letters = regex.sub(r"\P{L}+", "", all_chars)
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table
