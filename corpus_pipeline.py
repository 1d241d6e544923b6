"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact PII and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from medsift.llm import byte_pairs, tables
from medsift.llm.decontamination import find_contamination
from medsift.llm.jaccard import find_jaccard_groups
from medsift.llm.personal_data import redact
from medsift.llm.quality import score_quality
from medsift.llm.queries import BYTE_RANKS
from medsift.llm.selection import deduplicate_by_group, drop_rejected
from medsift.llm.tasks import staged
from medsift.operators.skew import ensure_parallelism
from medsift.workspace import release


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail quality scoring against the trusted reference documents."""
    quality_scores = score_quality(
        ensure_parallelism(docs), tables.trusted_ids(spark, sf_dir)
    )
    return drop_rejected(docs, quality_scores.filter("NOT keep"), "lang")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return deduplicate_by_group(
        docs, find_jaccard_groups(ensure_parallelism(docs), count_links=False)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or approximate match of a benchmark item."""
    return drop_rejected(
        docs,
        find_contamination(ensure_parallelism(docs), tables.benchmark(spark, sf_dir)),
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``."""
    return redact(ensure_parallelism(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE and return ``doc_id``, ``ids`` and ``n_tokens``."""
    encoded = byte_pairs.encode(ensure_parallelism(docs), BYTE_RANKS)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, staging each result as Parquet for the next stage."""
    docs = tables.documents(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
