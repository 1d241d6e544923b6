import math
import zlib
from collections import Counter

import pytest

from medsift.llm import queries
from medsift.llm.languages import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_dataframe,
    read_table_rows,
    with_edge_case_rows,
)

COLUMNS = ("doc_id", "text", "lang")
LABELLED = [
    (1, "The weather is rather wet there.", "en"),
    (2, "With these words, the thing is said", "en"),
    (2, "With these words, the thing is said", "en"),
    (3, "Das Wetter ist schön, nicht wahr?", "de"),
    (None, "Größere Schwierigkeiten", "de"),
    (5, None, "fr"),
    (6, "sans langue", None),
]


def ngrams(text):
    padded = "  " + "".join(c.lower() if c.isalpha() else " " for c in text) + "   "
    all_ngrams = (
        padded[start : start + n] for n in (1, 2, 3) for start in range(len(text) + 3)
    )
    return [gram for gram in all_ngrams if gram.strip()]


def test_posteriors_match_reference_naive_bayes(spark):
    counts = {
        language: Counter(
            g for _, text, lang in LABELLED if lang == language for g in ngrams(text)
        )
        for language in ("de", "en")
    }
    vocab = counts["de"] | counts["en"]
    priors = {"de": 2 / 5, "en": 3 / 5}
    model = fit_language_model(
        make_dataframe(spark, LABELLED, "count", columns=COLUMNS), bucket_bits=22
    )
    texts = ["is", "er", "WET 12", "ist es", "xyz"]
    for row in identify_languages(
        make_dataframe(spark, list(enumerate(texts))), model
    ).collect():
        known_ngrams = [gram for gram in ngrams(texts[row.doc_id]) if gram in vocab]
        joint_probs = {
            language: priors[language]
            * math.prod(
                (ngram_counts[gram] + 0.1) / (ngram_counts.total() + 0.1 * len(vocab))
                for gram in known_ngrams
            )
            for language, ngram_counts in counts.items()
        }
        assert row.lang_pred == max(joint_probs, key=joint_probs.get)
        assert row.score == pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values()), abs=1e-4
        )


def test_only_texts_without_letters_are_undetermined(spark):
    model = fit_language_model(make_dataframe(spark, LABELLED, columns=COLUMNS))
    texts = ["schön " * 10 + "the weather " * 100_000, *EDGE_CASE_TEXTS]
    rows = with_edge_case_rows(texts)
    predictions = identify_languages(
        make_dataframe(spark, rows, "lang", "score"), model
    ).collect()
    assert to_multiset(
        (row.doc_id, row.lang_pred != "und", row.score >= 0.5) for row in predictions
    ) == to_multiset(
        (doc_id, *[any(map(str.isalpha, text or ""))] * 2) for doc_id, text in rows
    )
    assert (0, "en", 1.0) in predictions


def test_held_out_accuracy_meets_threshold(spark, corpus_dir):
    labels = dict(read_table_rows(corpus_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, corpus_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in labels
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(spark):
    model = fit_language_model(make_dataframe(spark, [], columns=COLUMNS))
    assert to_multiset(
        identify_languages(make_dataframe(spark, [(1, "text")]), model)
    ) == to_multiset([(1, "und", 0.0)])
    assert identify_languages(make_dataframe(spark, []), model).count() == 0
