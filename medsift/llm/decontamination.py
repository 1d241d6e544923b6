"""Detect benchmark items in training documents, including edited or paraphrased copies.

A *seed* is a word trigram from a benchmark item that is unlikely to occur by chance. Documents are
scanned for seeds, the passages around the hits are joined to the items on those seeds, and each
candidate pair is aligned once.

Rarity is estimated from the corpus frequencies of a seed's individual words rather than the
frequency of the seed itself, so an item that leaked into thousands of documents keeps its seeds.
"""

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
)

from medsift.llm.alignment import MATCH_SCORE, align
from medsift.llm.arrays import (
    decode_utf8,
    flatten_binary,
    flatten_list,
    to_list_array,
    merge_ranges,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from medsift.llm.hashing import HashedWords, find_words, ngram_hashes
from medsift.llm.tasks import (
    BATCH_BYTES,
    prepare_arrow_schema,
    map_slices,
    slice_batch,
    staged,
    text_hash,
    select_texts,
)
from medsift.operators.skew import lookup_join
from medsift.session import task_slots
from medsift.workspace import release

SEED_WORDS = 3
# Minimum seed surprisal: a seed occurs by chance at most once per 2**SEED_BITS positions.
SEED_BITS = 24
# Keep this many of an item's rarest n-grams as seeds, even if they fall below SEED_BITS.
MIN_SEEDS = 8
# An alignment scoring below this many matched words is accepted only if it covers the whole item.
MIN_WORDS = 8
# An alignment scoring at least this many matched words is accepted regardless of item length.
SUFFICIENT_WORDS = 25

_WORD_BUCKET_BITS = 20
_FILTER_BITS = 27


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_score: float = 0.4
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    Words are lowercased runs of letters and digits. ``score`` is the best local alignment score as
    a fraction of a perfect match: 1 for an exact copy, 0.5 for half the item, and about 0.55 with
    30% of the words replaced. A match must reach ``min_score`` or, for an excerpt of a long item,
    score the equivalent of ``SUFFICIENT_WORDS`` matched words. Returns ``doc_id``, ``text_hash``,
    ``item_id``, ``score``, and the document's zero-based aligned span ``[first_word, end_word)``.

    Null or empty texts and items shorter than ``SEED_WORDS`` words never match. Duplicate documents
    and duplicate items produce a single row. Ids may be null, and either input may be empty.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1.")
    texts_df = select_texts(docs, text_hash())
    items_df = staged(
        _extract_item_seeds(benchmark, _broadcast_word_surprisal(texts_df))
    )
    seeds_df = items_df.select(explode("seeds").alias("seed"), "item").distinct()
    passages_df = staged(
        _find_candidate_passages(texts_df, _build_seed_filter(items_df))
    )

    hits_df = passages_df.select("passage", explode("seeds").alias("seed"))
    candidates_df = (
        lookup_join(hits_df, seeds_df, ["seed"], "passage")
        .dropna()
        .select("passage", "item")
        .distinct()
    )
    with_passage_df = candidates_df.join(passages_df.drop("seeds"), "passage")
    pairs_df = lookup_join(with_passage_df, items_df.drop("seeds"), ["item"], "passage")
    repartitioned_df = pairs_df.repartition(
        task_slots(docs.sparkSession), "passage", "item"
    )
    schema = "doc_id long, text_hash long, item_id long, score double, first_word long, end_word long"

    def align_pairs(batch: pa.RecordBatch) -> list:
        alignments = list(_align_batch(batch, min_score))
        row_indices, *alignment_columns = zip(*alignments) if alignments else [()] * 4
        keys = batch.select(["doc_id", "text_hash", "item_id"]).take(
            pa.array(row_indices, pa.int64())
        )
        return [*keys.columns, *alignment_columns]

    matches_df = staged(
        map_slices(repartitioned_df, align_pairs, schema, "words", BATCH_BYTES // 8)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.max(struct("score", "first_word", "end_word")).alias("best"))
        .select("doc_id", "text_hash", "item_id", "best.*")
    )
    release(items_df, passages_df)
    return matches_df


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_score: float = 0.4
) -> DataFrame:
    """Summarize the :func:`find_contamination` matches for each row of ``docs``.

    Returns ``doc_id``, ``contaminated``, ``n_items``, the ``item_id`` and ``score`` of the best
    match (the lowest id on a tie; null for a clean document) and ``text_hash``.
    """
    doc_matches_df = (
        find_contamination(docs, benchmark, min_score)
        .groupBy(struct("doc_id", "text_hash").alias("row"))
        .agg(
            count("*").alias("items"),
            expr("min(struct(-score AS loss, item_id)) AS best"),
        )
    )
    doc_keys_df = select_texts(docs, text_hash()).select(
        struct("doc_id", "text_hash").alias("row")
    )
    return doc_keys_df.join(doc_matches_df, "row", "left").selectExpr(
        "row.doc_id",
        "items IS NOT NULL AS contaminated",
        "ifnull(items, 0) AS n_items",
        "best.item_id",
        "-best.loss AS score",
        "row.text_hash",
    )


def _words(texts: pa.Array) -> HashedWords:
    data, offsets = flatten_binary(pc.utf8_lower(texts))
    in_word = ((data >= ord("a")) & (data <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points, inverse = np.unique(decode_utf8(data[non_ascii]), return_inverse=True)
    is_word_char = np.array(
        [_is_word_character(code_point) for code_point in code_points.tolist()], bool
    )
    in_word[non_ascii] = is_word_char[inverse][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return find_words(data, offsets, in_word)


@cache
def _is_word_character(code_point: int) -> bool:
    return unicodedata.category(chr(code_point))[0] in "LMN"


def _word_buckets(words: HashedWords) -> np.ndarray:
    return (words.hashes >> 64 - _WORD_BUCKET_BITS).view(np.int64)


def _broadcast_word_surprisal(texts_df: DataFrame) -> Broadcast:
    """Broadcast a fixed-size array of corpus-wide surprisal, in bits, per word hash bucket."""
    schema = "bucket int, count long"
    arrow_schema = prepare_arrow_schema(texts_df.sparkSession, schema)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _WORD_BUCKET_BITS, np.int64)
        for chunk in (
            chunk
            for batch in batches
            for chunk in slice_batch(batch, "text", BATCH_BYTES)
        ):
            np.add.at(counts, _word_buckets(_words(chunk["text"])), 1)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], schema=arrow_schema
        )

    counts_df = (
        texts_df.select("text")
        .mapInArrow(count_words, schema)
        .groupBy("bucket")
        .sum("count")
    )
    buckets, bucket_counts = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    smoothed_counts = np.ones(1 << _WORD_BUCKET_BITS)
    smoothed_counts[buckets] += bucket_counts
    surprisal = np.log2((bucket_counts.sum() + 1) / smoothed_counts).astype(np.float32)
    return texts_df.sparkSession.sparkContext.broadcast(surprisal)


def _extract_item_seeds(benchmark: DataFrame, surprisal: Broadcast) -> DataFrame:
    def select_seeds(batch: pa.RecordBatch) -> list:
        words = _words(batch["text"])
        ngrams, is_complete = ngram_hashes(words, SEED_WORDS)
        positions = np.flatnonzero(is_complete)
        word_surprisal = surprisal.value[_word_buckets(words)]
        ngram_surprisal = sum(
            word_surprisal[positions + offset] for offset in range(SEED_WORDS)
        )
        ngram_offsets = np.searchsorted(positions, words.offsets)
        order = np.lexsort((-ngram_surprisal, offsets_to_row_indices(ngram_offsets)))
        is_seed = (ngram_surprisal[order] >= SEED_BITS) | (
            concat_ranges(0, np.diff(ngram_offsets)) < MIN_SEEDS
        )
        seeds = to_list_array(
            ngrams[positions[order[is_seed]]].view(np.int64),
            lengths_to_offsets(is_seed)[ngram_offsets],
        )
        return [
            batch["doc_id"],
            to_list_array(words.hashes.view(np.int64), words.offsets),
            seeds,
        ]

    items_df = select_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    with_seeds_df = map_slices(
        items_df,
        select_seeds,
        "item_id long, item_words array<long>, seeds array<long>",
    )
    return with_seeds_df.withColumn("item", monotonically_increasing_id())


def _build_seed_filter(items_df: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitset of seed hashes. The later join removes false positives.

    Each 64-bit block is paired with the length of the longest item that has a seed in that block.
    """
    seeds_df = items_df.select(
        explode("seeds").alias("seed"), size("item_words").alias("length")
    )
    blocks_df = (
        seeds_df.withColumn("bit", shiftrightunsigned("seed", 64 - _FILTER_BITS))
        .groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(1L << int(bit & 63))"), F.max("length"))
    )
    block_indices, masks, lengths = (
        column.to_numpy() for column in blocks_df.toArrow().columns
    )
    bitset, max_item_lengths = (
        np.zeros(1 << _FILTER_BITS - 6, dtype) for dtype in (np.int64, np.int32)
    )
    bitset[block_indices], max_item_lengths[block_indices] = masks, lengths
    return items_df.sparkSession.sparkContext.broadcast((bitset, max_item_lengths))


def _find_candidate_passages(texts_df: DataFrame, seed_filter: Broadcast) -> DataFrame:
    """Extract the words an alignment could span around each seed filter hit, merging overlaps."""

    def extract_passages(batch: pa.RecordBatch) -> list:
        words = _words(batch["text"])
        ngrams, is_complete = ngram_hashes(words, SEED_WORDS)
        bit_indices = (ngrams >> 64 - _FILTER_BITS).view(np.int64)
        bitset, max_item_lengths = seed_filter.value
        hits = np.flatnonzero(
            bitset[bit_indices >> 6] >> (bit_indices & 63) & is_complete
        )
        # The gap penalty is half the match score, so alignments span less than 3x the item length.
        max_spans = 3 * max_item_lengths[bit_indices[hits] >> 6].astype(np.int64)
        row_indices = np.searchsorted(words.offsets, hits, "right") - 1
        row_indices, starts, ends = merge_ranges(
            row_indices,
            np.maximum(hits - max_spans, words.offsets[row_indices]),
            np.minimum(hits + max_spans, words.offsets[row_indices + 1]),
        )
        passage_words = words.hashes[concat_ranges(starts, ends - starts)].view(
            np.int64
        )
        return [
            *batch.select(["doc_id", "text_hash"]).take(row_indices).columns,
            starts - words.offsets[row_indices],
            to_list_array(passage_words, lengths_to_offsets(ends - starts)),
            to_list_array(
                ngrams[hits].view(np.int64),
                np.append(np.searchsorted(hits, starts), len(hits)),
            ),
        ]

    schema = (
        "doc_id long, text_hash long, start long, words array<long>, seeds array<long>"
    )
    return map_slices(texts_df, extract_passages, schema).withColumns(
        {"passage": monotonically_increasing_id(), "seeds": array_distinct("seeds")}
    )


def _align_batch(
    batch: pa.RecordBatch, min_score: float
) -> Iterator[tuple[int, float, int, int]]:
    item_words, item_offsets = flatten_list(batch["item_words"])
    passage_words, passage_offsets = flatten_list(batch["words"])
    for row_index, passage_start in enumerate(batch["start"].to_pylist()):
        item = item_words[item_offsets[row_index] : item_offsets[row_index + 1]]
        passage = passage_words[
            passage_offsets[row_index] : passage_offsets[row_index + 1]
        ]
        threshold = MATCH_SCORE * max(
            min(min_score * len(item), SUFFICIENT_WORDS), min(MIN_WORDS, len(item))
        )
        passage_vocab = set(passage.tolist())
        if (
            MATCH_SCORE * sum(word in passage_vocab for word in item.tolist())
            >= threshold
        ):
            score, start, end = align(item, passage)
            if score >= threshold:
                yield row_index, score / (
                    MATCH_SCORE * len(item)
                ), passage_start + start, passage_start + end
