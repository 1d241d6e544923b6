"""Queries that run each corpus operator on a data directory, given ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from medsift.llm import byte_pairs, tables
from medsift.llm.decontamination import flag_contaminated
from medsift.llm.jaccard import find_jaccard_groups
from medsift.llm.languages import fit_language_model, identify_languages
from medsift.llm.personal_data import PII_DETECTORS, find_personal_data
from medsift.llm.quality import score_quality
from medsift.llm.repeats import remove_repeats
from medsift.llm.token_counts import count_tokens
from medsift.llm.token_store import read_token_store, write_token_store
from medsift.operators.skew import ensure_parallelism
from medsift.workspace import create_work_folder

CONTEXT_TOKENS = 2048
PASSAGE_WORDS = 51
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_jaccard_groups(_documents(spark, data_dir)).drop(
        "group_key", "text_hash"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte repeats and return per-document removal counts and a digest of what remains.

    Also reports how much of each document lies in passages of over 50 words shared with another.
    """
    return remove_repeats(
        _documents(spark, data_dir), passage_words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(shared_spans, 0L, (total, s) -> total + s.end - s.start) AS n_shared_bytes",
        "bigint(size(shared_spans)) AS n_shared_spans",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 2,048-token context window."""
    counts_df = count_tokens(_documents(spark, data_dir), WORD_TOKENIZER)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plain PII counts by kind and all its spans, plain or obfuscated."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    spans_df = find_personal_data(_documents(spark, data_dir))
    return spans_df.selectExpr(
        "*", "filter(spans, s -> NOT s.disguised) AS plain"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_DETECTORS
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(spans) - size(plain)) AS n_disguised",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, read it back, and return each document's offset, length and checksum."""
    store_dir = create_work_folder(spark, "tokens")
    write_token_store(tables.documents(spark, data_dir), store_dir, BYTE_TOKENIZER)
    return read_token_store(spark, store_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    flags_df = flag_contaminated(
        _documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )
    return flags_df.drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    docs = _documents(spark, data_dir)
    is_held_out = expr("crc32(string(doc_id)) % 5 = 0")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity against the trusted documents and whether to keep it."""
    trusted_ids = tables.trusted_ids(spark, data_dir)
    return score_quality(_documents(spark, data_dir), trusted_ids).drop("text_hash")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    encoded_df = byte_pairs.encode(_documents(spark, data_dir), BYTE_RANKS).selectExpr(
        "*",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
    )
    return byte_pairs.decode(encoded_df, BYTE_RANKS).selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(tables.documents(spark, data_dir))
