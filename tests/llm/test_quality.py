import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from medsift.llm import kneser_ney, queries, shards
from medsift.llm.quality import score_quality
from tests.llm.corpus import to_multiset, make_dataframe, read_table_rows

COLUMNS = ("doc_id", "text", "lang")
WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnprst"]


def generate_text(length, seed):
    """Generate lowercase words from a Zipf distribution, without consecutive duplicates."""
    sampled = random.Random(seed).choices(
        WORDS, [rank**-1.3 for rank in range(1, 176)], k=length
    )
    return [
        word for word, previous in zip(sampled, [None, *sampled]) if word != previous
    ]


def generate_text_with_rare_words(length, seed):
    """Like ``generate_text``, but sample about 25% of the text from roughly 30,000 rare words."""
    rng = random.Random(seed)
    sampled = [
        rng.choice(WORDS) + rng.choice(WORDS) if rng.random() < 0.25 else word
        for word in generate_text(length, seed + 0.5)
    ]
    return [
        word for word, previous in zip(sampled, [None, *sampled]) if word != previous
    ]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts):
        self.known = {word for text in texts for word in text}
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, self.discounts[order] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if all(
                    0 < estimate < k for k, estimate in enumerate(estimates, start=1)
                ):
                    self.discounts[order] = [0, *estimates]
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        tokens = ["<s>", "<s>", *text, "</s>"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def share(self, token):
        """Return the token's base probability, used to distribute the backoff mass.

        All test words have the same word shape; integer tokens represent the other 255 shapes.
        """
        uniform_prob = 1 / (len(self.known) + 2)
        if token in self.known or token == "</s>":
            return uniform_prob
        same_shape_count = len(self.known) if isinstance(token, str) else 0
        return uniform_prob * (same_shape_count + 1) / (len(self.known) + 256)

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else self.share(*ngram)
        )
        next_word_counts = self.followers[ngram[:-1]]
        if not next_word_counts:
            return lower_order_prob
        word_discounts = {
            word: self.discounts[len(ngram)][min(count, 3)]
            for word, count in next_word_counts.items()
        }
        discounted_count = next_word_counts.get(ngram[-1], 0) - word_discounts.get(
            ngram[-1], 0
        )
        return (
            discounted_count + sum(word_discounts.values()) * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text):
        ngrams = self.trigrams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def test_perplexities_match_reference_across_blocks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 1000)
    monkeypatch.setattr(shards, "WAVE_BYTES", 20_000)
    training_texts = {
        0: [generate_text(150, seed) for seed in range(40)],
        5: [generate_text(30, 99), generate_text(1, 98)],
    }
    reference_models = {
        model: ReferenceKneserNey(texts) for model, texts in training_texts.items()
    }
    assert (
        reference_models[0].discounts[3]
        != reference_models[5].discounts[3]
        == [0, 0.5, 1, 1.5]
    )
    tokens = [*reference_models[0].known, "</s>", "<plain>", *range(255)]
    assert sum(
        reference_models[0].probability((*WORDS[:2], token)) for token in tokens
    ) == pytest.approx(1)

    training_rows = [
        (model, " ".join(text))
        for model, texts in training_texts.items()
        for text in texts
    ]
    models = kneser_ney.fit_ngram_models(
        make_dataframe(spark, training_rows, columns=("model", "text"))
    )
    eval_rows = [
        (m, " ".join(generate_text(n, 1000 + n)))
        for m in (0, 5, 7)
        for n in (0, 1, 2, 9, 80, 3000)
    ]
    eval_df = make_dataframe(spark, eval_rows, columns=("model", "text")).selectExpr(
        "*", "model m", "text t"
    )
    scored_rows = kneser_ney.compute_perplexities(models, eval_df).collect()
    assert to_multiset(row[:3] for row in scored_rows) == to_multiset(
        (m, t, len(t.split())) for m, t in eval_rows
    )
    for row in scored_rows:
        if row.t and row.m in reference_models:
            assert row.perplexity == pytest.approx(
                reference_models[row.m].perplexity(row.t.split())
            )
        else:
            assert row.perplexity is None


def test_large_model_distinguishes_rare_words(spark):
    texts = [generate_text_with_rare_words(1000, seed) for seed in range(120)]
    assert sum(map(len, texts)) > 100_000
    reference_model = ReferenceKneserNey(texts)
    columns = ("model", "text")
    training_df = make_dataframe(
        spark, [(0, " ".join(text)) for text in texts], columns=columns
    )
    eval_rows = [
        (0, " ".join(text))
        for text in (
            texts[0],
            generate_text_with_rare_words(500, 999),
            ["unseen", "wörds"],
        )
    ]
    scored_df = kneser_ney.compute_perplexities(
        kneser_ney.fit_ngram_models(training_df),
        make_dataframe(spark, eval_rows, columns=columns).selectExpr("*", "text t"),
    )
    assert {row.t: row.perplexity for row in scored_df.collect()} == pytest.approx(
        {text: reference_model.perplexity(text.split()) for _, text in eval_rows}
    )


def test_small_model_scores_large_corpus_with_replicated_shard(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 100)
    training_words = generate_text(60, 0)
    columns = ("model", "text")
    reference_model = ReferenceKneserNey([training_words])
    texts = [generate_text(300, seed) for seed in range(20)]
    models = kneser_ney.fit_ngram_models(
        make_dataframe(spark, [(0, " ".join(training_words))], columns=columns)
    )
    eval_df = make_dataframe(
        spark, [(0, " ".join(text)) for text in texts], columns=columns
    )
    actual = sorted(
        row.perplexity
        for row in kneser_ney.compute_perplexities(models, eval_df).collect()
    )
    assert actual == pytest.approx(sorted(map(reference_model.perplexity, texts)))


def test_large_input_is_counted_and_scored_in_batches(spark, monkeypatch):
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 500)
    monkeypatch.setattr(shards, "WAVE_BYTES", 10_000)
    batch_bytes = []
    original_count_order = kneser_ney._count_order

    def count_order_spy(sharded_df, order, num_shards):
        if order == kneser_ney.ORDER:
            batch_bytes.append(sharded_df.selectExpr("sum(length(ngrams))").first()[0])
        return original_count_order(sharded_df, order, num_shards)

    monkeypatch.setattr(kneser_ney, "_count_order", count_order_spy)
    texts = [generate_text_with_rare_words(1000, seed) for seed in range(4)]
    texts_df = make_dataframe(
        spark, [(0, " ".join(text)) for text in texts], columns=("model", "text")
    )
    scored_df = kneser_ney.compute_perplexities(
        kneser_ney.fit_ngram_models(texts_df), texts_df
    )
    assert max(batch_bytes) < 0.7 * sum(batch_bytes)
    expected = sorted(map(ReferenceKneserNey(texts).perplexity, texts))
    assert sorted(row.perplexity for row in scored_df.collect()) == pytest.approx(
        expected
    )


def test_token_hash_is_mixed_once_for_all_ngram_orders(monkeypatch):
    words = generate_text_with_rare_words(5000, 0)
    input_sizes = []
    original_mix = kneser_ney.mix
    block = kneser_ney._tokenize_batch(
        pa.record_batch({"model": [3], "text": [" ".join(words)]})
    )

    def mix_spy(values):
        input_sizes.append(values.size)
        return original_mix(values)

    monkeypatch.setattr(kneser_ney, "mix", mix_spy)
    trigram_keys = kneser_ney._ngram_keys_by_position(block)[0][-1][
        kneser_ney.ORDER - 1 :
    ]
    assert len(set(trigram_keys)) == len(set(ReferenceKneserNey([]).trigrams(words)))
    assert sum(input_sizes) < 1.01 * len(words)


def test_large_models_reject_gibberish_and_other_languages(spark):
    trusted_rows = [
        (doc_id, " ".join(generate_text_with_rare_words(600, doc_id)), "xx")
        for doc_id in range(400)
    ]
    assert sum(len(text.split()) for _, text, _ in trusted_rows) > 200_000
    rng = random.Random(0)
    clean_text = " ".join(generate_text_with_rare_words(300, 999))
    # Synthetic cases: clean text, random letters, and two languages made by letter substitution.
    cases = [
        clean_text,
        " ".join("".join(rng.choices("qwxzjvhy", k=7)) for _ in range(300)),
        clean_text.translate(str.maketrans("bdfgk", "chjvw")),
        clean_text.translate(str.maketrans("bdfgkaeioulmnprst", "бдфгкаеиоулмнпрст")),
    ]
    rows = trusted_rows + [
        (doc_id, text, "xx") for doc_id, text in enumerate(cases, start=1000)
    ]
    scored_df = score_quality(
        make_dataframe(spark, rows, columns=COLUMNS), spark.range(400).toDF("doc_id")
    )
    assert to_multiset(scored_df.filter("NOT keep").select("doc_id")) == to_multiset(
        [(1001,), (1002,), (1003,)]
    )


def test_rejects_low_quality_text_and_handles_edge_cases(spark):
    trusted_rows = [
        (doc_id, " ".join(generate_text(120, doc_id)), "xx" if doc_id % 3 else None)
        for doc_id in range(90)
    ]
    clean_words = generate_text(150, 500)
    # Synthetic cases: clean text and several corrupted variants of it.
    cases = [
        (100, " ".join(clean_words), "xx", True),
        (100, " ".join(clean_words), "xx", True),
        (100, " | ".join(clean_words), "xx", False),
        (101, "!! ".join(clean_words).upper(), "xx", False),
        (102, " ".join(word for word in clean_words for _ in range(6)), "xx", False),
        (103, "$$$ ".join(clean_words), None, False),
        (104, "$$$ ".join(clean_words), "no trusted text", True),
        (105, " ".join(generate_text(200_000, 501)), "xx", True),
        (None, " ".join(clean_words), None, True),
        (106, None, "xx", False),
        (107, " \n", "xx", False),
    ]
    docs_df = make_dataframe(
        spark,
        trusted_rows + [c[:3] for c in cases],
        "model",
        "trusted",
        "keep",
        columns=COLUMNS,
    )
    trusted_ids_df = spark.createDataFrame(
        [(n,) for n in [*range(90), 0, None, 106]], "doc_id long"
    )
    assert to_multiset(
        score_quality(docs_df, trusted_ids_df).select("doc_id", "lang", "keep")
    ) == to_multiset(
        [(n, lang, True) for n, _, lang in trusted_rows]
        + [(n, lang, keep) for n, _, lang, keep in cases]
    )


def test_query_agrees_with_quality_labels(spark, corpus_dir):
    keep_by_id = {
        row.doc_id: row.keep
        for row in queries.document_quality(spark, corpus_dir).collect()
    }
    confusion_matrix = Counter(
        (label, keep_by_id[doc_id])
        for doc_id, label in read_table_rows(corpus_dir, "labels", "doc_id", "quality")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_documents_are_kept_unscored_without_trusted_text(spark):
    scored_df = score_quality(
        make_dataframe(spark, [(1, "text", "xx")], columns=COLUMNS),
        make_dataframe(spark, []),
    )
    assert to_multiset(scored_df.select("doc_id", "perplexity", "keep")) == to_multiset(
        [(1, None, True)]
    )


def test_keeps_short_text_with_a_few_rare_words(spark):
    trusted_rows = [
        (doc_id, " ".join(generate_text(120, doc_id)), "xx") for doc_id in range(90)
    ]
    rare_text = " ".join(WORDS[100:103])
    # Synthetic cases: three rare words, a long text repeating them, and four junk tokens.
    cases = [(100, rare_text), (101, f"{rare_text} " * 30), (102, "A!! B$$ | ###")]
    docs_df = make_dataframe(
        spark, trusted_rows + [(*case, "xx") for case in cases], columns=COLUMNS
    )
    scored_df = score_quality(docs_df, spark.range(90).toDF("doc_id")).filter(
        "doc_id >= 100"
    )
    short_doc, long_doc, junk_doc = scored_df.orderBy("doc_id").collect()
    assert long_doc.threshold < short_doc.perplexity < short_doc.threshold
    assert (short_doc.keep, long_doc.keep, junk_doc.keep) == (True, False, False)
