"""Document quality filtering by perplexity under language models trained on trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    greatest,
    isnull,
    lit,
    ln,
    nullif,
    pmod,
    when,
)

from medsift.llm.kneser_ney import MAX_MODELS, fit_ngram_models, compute_perplexities
from medsift.llm.selection import IdSet
from medsift.llm.tasks import text_hash, select_texts
from medsift.workspace import release

# Models come in pairs: one pair for null, one per language, and an untrained pair for all others.
MAX_LANGUAGES = MAX_MODELS // 2 - 2

# To be rejected, a whole text must be this many times less likely than the quantile allows.
MIN_ODDS = 1e6

# Quantiles are computed from a histogram of all log-perplexities, with bins half a percent wide.
_STEPS_PER_NAT = 200


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.995,
    margin: float = 1.5,
) -> DataFrame:
    """Score documents (``doc_id``, ``text``, ``lang``) by perplexity against ``trusted_ids``.

    Texts are split into two folds by hash. One Kneser-Ney model is trained per language and fold on
    all of its trusted text. Each document is scored by the other fold's model, so no model scores
    its own training data. The ``threshold`` is the given ``quantile`` of the perplexities of the
    language's trusted documents, times a ``margin`` that allows for small samples. One rare word
    can inflate the mean of a short text, so the margin is widened there to satisfy ``MIN_ODDS``.

    Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold``, ``keep`` and
    ``text_hash`` for each row.

    A null, empty or blank text has no perplexity and is rejected. A null ``lang`` is treated as a
    separate language. A document whose language lacks trusted text in either fold cannot be
    evaluated and is kept. Duplicate documents count again in training; duplicate trusted ids do
    not, and a null id is never trusted. Empty input produces empty output.
    """
    texts_df = select_texts(docs, "lang", text_hash())
    trusted_id_set = IdSet(trusted_ids)
    trusted_df = trusted_id_set.members(texts_df)
    language_rows = (
        trusted_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The trusted documents have more than {MAX_LANGUAGES} languages."
        )
    languages = array(
        *map(lit, sorted(row.lang for row in language_rows if row.lang is not None))
    )
    position = nullif(
        array_position(languages.cast("array<string>"), col("lang")), lit(0)
    )
    language_id = when(isnull("lang"), 0).otherwise(
        coalesce(position, lit(MAX_LANGUAGES + 1))
    )
    fold = pmod("text_hash", lit(2))

    def fit_and_score(training_fold: int) -> DataFrame:
        model_id = (2 * language_id + training_fold).alias("model")
        training_df = trusted_df.filter(fold == training_fold).select("text", model_id)
        models = fit_ngram_models(training_df.filter(col("text").rlike(r"\S")))
        held_out_df = compute_perplexities(
            models, texts_df.filter(fold != training_fold).select("*", model_id)
        )
        release(*models.counts.pieces)
        return held_out_df

    # Process the folds sequentially so that only one fold's counts are on disk at a time.
    scored_df = fit_and_score(0).union(fit_and_score(1))

    quantiles_df = broadcast(_quantiles(trusted_id_set.members(scored_df), quantile))
    effective_margin = greatest(
        lit(margin), F.pow(lit(MIN_ODDS), 1 / (col("n_words") + 1))
    )
    joined_df = scored_df.join(
        quantiles_df, col("lang").eqNullSafe(col("of_lang")), "left"
    )
    return joined_df.withColumn(
        "threshold", col("quantile") * effective_margin
    ).selectExpr(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        "threshold",
        "n_words > 0 AND ifnull(perplexity <= threshold, true) AS keep",
        "text_hash",
    )


def _quantiles(trusted_df: DataFrame, quantile: float) -> DataFrame:
    """Return the perplexity quantile per language, for at most ``MAX_LANGUAGES`` languages."""
    bin_index = ceil(ln("perplexity") * _STEPS_PER_NAT).alias("step")
    scored_df = trusted_df.filter("perplexity IS NOT NULL")
    histogram_df = scored_df.groupBy(col("lang").alias("of_lang"), bin_index).count()
    window = Window.partitionBy("of_lang")
    cdf = F.sum("count").over(window.orderBy("step")) / F.sum("count").over(window)
    return (
        histogram_df.withColumn("share", cdf)
        .filter(col("share") >= quantile)
        .groupBy("of_lang")
        .agg(exp(F.min("step") / _STEPS_PER_NAT).alias("quantile"))
    )
