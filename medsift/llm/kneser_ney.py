"""Interpolated modified Kneser-Ney trigram models (Chen and Goodman, 1998) as Spark tables.

Multiple models are fitted at once, with each row identifying its model by an integer ID. Training
counts are stored in a distributed table that is never collected on one machine. Document perplexity
is computed through a sharded join with that table (see :mod:`medsift.llm.shards`).

Text is tokenized on whitespace, preserving case and punctuation. Consecutive repeats of a word get
a distinct token for each position in the run, so repetition is penalized instead of becoming
predictable. The vocabulary includes every training token, however rare. Out-of-vocabulary (OOV)
tokens together receive one token's share of the probability mass freed by discounting. That share
is split by *shape*, the character classes in a token, so an OOV word is less probable than any
known word, and an OOV ``WORD!!`` even less so unless its shape is common in the training text.

A token is encoded in 64 bits: its shape followed by its hash. N-grams are the columns of an array
whose first row is the model ID and whose other rows are the tokens. The table is keyed by a 63-bit
hash of these values.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medsift.llm.arrays import (
    run_start_mask,
    flatten_binary,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    sum_by_row,
)
from medsift.llm.hashing import ODD_MULTIPLIER, find_words, mix, non_whitespace_mask
from medsift.llm.keys import factorize_keys
from medsift.llm.shards import (
    Answers,
    ShardedTable,
    partition_batch,
    deserialize_batch,
    shard_count,
    store_blocks,
    merge_partial_aggregates,
    aggregate_by_shard,
    wave_count,
    with_table_values,
)
from medsift.llm.tasks import prepare_arrow_schema, map_slices, slice_batch, staged
from medsift.session import overridden
from medsift.workspace import union_materialized, release

ORDER = 3
MAX_MODELS = 1024
BLOCK_BYTES = 12 * 1024 * 1024

_BEGIN, _END, _OF_SHAPE = 1, 2, 3
_BOUNDARY_TOKENS = np.array([_BEGIN, _END], np.uint64)
_HASH_BITS = 56
# A shape has one bit per character class; the highest bit flags a repeated word.
_SHAPES, _REPEAT = 256, 128
# Discounts for counts of 1, 2 and 3+, used when the data is too sparse to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Approximate bytes of training text per key in the counts table.
_BYTES_PER_KEY = 4
# Approximate bytes of scored text that a shard serves per key of its capacity.
_BYTES_PER_REQUEST = 12
_TOKENS_PER_SLICE = 50_000
_BYTES_PER_SLICE = 256 * 1024
# Packed counts are mostly small integers, which entropy coding compresses far better than Snappy.
# Higher levels only search harder for repeated sequences, which are rare in hashes.
_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_STAT_COLUMNS = ("count", "total", "once", "twice", "more")
_PARTIAL_COLUMNS = ("shard", "keys", *_STAT_COLUMNS)
# Number of n-grams with a given count, indexed by model, order and count (up to 4).
_COUNT_OF_COUNTS_SHAPE = (MAX_MODELS, ORDER + 1, 5)


@dataclass(frozen=True)
class NgramModels:
    """Fitted n-gram models.

    ``counts`` maps each n-gram key to its ``count``. For lower orders this is the continuation
    count, the number of distinct preceding tokens. For the n-gram as a context, it also stores the
    ``total`` of its successor counts and how many of those are 1 (``once``), 2 (``twice``) or
    higher (``more``). For a shape key, ``count`` is the number of distinct tokens with that shape.
    """

    counts: ShardedTable
    discounts: np.ndarray


def fit_ngram_models(rows: DataFrame) -> NgramModels:
    """Fit one model per ``model`` ID (below ``MAX_MODELS``) on all of its ``text``.

    Large inputs are counted in multiple passes (waves), partitioned by each n-gram's last token,
    which all of its suffixes share. Only one wave's full n-grams are on disk at a time.
    """
    blocks = store_blocks(rows.select("model", "text"), _tokenize_batch, BLOCK_BYTES)
    n_shards = shard_count(blocks.text_bytes // _BYTES_PER_KEY)
    n_waves = wave_count(blocks.text_bytes)

    def count_wave(wave: int) -> DataFrame:
        def count_trigrams(block: pa.RecordBatch) -> list:
            chunks = _token_slices(deserialize_batch(block["content"][0]))
            trigrams = [_trigrams(chunk, wave, n_waves) for chunk in chunks]
            return _count_ngrams_by_shard(np.concatenate(trigrams, axis=1), n_shards)

        sharded_ngrams = map_slices(
            blocks.table, count_trigrams, "shard long, ngrams binary", "content", 1
        )
        order_results = []
        for order in range(ORDER, 0, -1):
            order_results.append(staged(_count_order(sharded_ngrams, order, n_shards)))
            sharded_ngrams = (
                order_results[-1].filter("ngrams IS NOT NULL").select("shard", "ngrams")
            )
        wave_result = staged(
            union_materialized(*order_results).filter("ngrams IS NULL").drop("ngrams")
        )
        release(*order_results)
        return wave_result

    with overridden(rows.sparkSession, _COMPRESSION_CONF):
        wave_results = [count_wave(wave) for wave in range(n_waves)]
        release(blocks.table)
        partials = union_materialized(*wave_results)
        counts = merge_partial_aggregates(
            partials.filter("keys IS NOT NULL").select(*_PARTIAL_COLUMNS),
            n_shards,
            n_waves,
        )
    discounts = _estimate_discounts(partials.filter("cell IS NOT NULL"))
    release(*wave_results)
    return NgramModels(counts, discounts)


def compute_perplexities(models: NgramModels, rows: DataFrame) -> DataFrame:
    """Replace ``text`` and ``model`` with ``n_words`` and the ``perplexity`` of the whole text.

    The end-of-text marker counts as a token. Perplexity is null if the text has no words or the
    model had no training text. Other columns pass through.
    """
    discounts = models.discounts
    passthrough_schema = rows.drop("text", "model").schema

    def score_block(batch: pa.RecordBatch, lookup: Answers) -> list:
        perplexities = [
            _compute_batch_perplexities(chunk, lookup, discounts)
            for chunk in _token_slices(batch)
        ]
        n_words = batch["tokens"].value_lengths().cast(pa.int64())
        return [
            *(batch[name] for name in passthrough_schema.names),
            n_words,
            pa.concat_arrays(perplexities),
        ]

    blocks = store_blocks(rows, _tokenize_batch, BLOCK_BYTES)
    estimated_requests = blocks.text_bytes // _BYTES_PER_REQUEST
    schema = ", ".join(
        filter(None, [passthrough_schema.toDDL(), "n_words long, perplexity double"])
    )
    with overridden(rows.sparkSession, _COMPRESSION_CONF):
        scored = with_table_values(
            blocks,
            models.counts,
            estimated_requests,
            _iter_lookup_keys,
            score_block,
            schema,
        )
    release(blocks.table)
    return scored


def _iter_lookup_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the lookup keys needed to score a block, in chunks that fit the CPU cache."""
    empty_context_keys, shape_keys = _model_keys(np.unique(batch["model"]))
    yield from (empty_context_keys, shape_keys.ravel())
    for model_batch in _split_by_model(batch):
        tokens = model_batch["tokens"].flatten()
        indices = tokens.indices.to_numpy()
        model_tokens = (
            tokens.dictionary[indices.min() : indices.max() + 1]
            if len(indices)
            else _BOUNDARY_TOKENS[:0]
        )
        vocab = np.append(model_tokens, _BOUNDARY_TOKENS)
        yield _keys(
            np.stack([np.full_like(vocab, model_batch["model"][0].as_py()), vocab])
        )
    for chunk in _token_slices(batch):
        yield from _ngram_keys_by_position(chunk)[0][1:]


def _compute_batch_perplexities(
    batch: pa.RecordBatch, lookup: Answers, discounts: np.ndarray
) -> pa.Array:
    """Return the perplexity of each text, or null where it is undefined.

    An n-gram's probability interpolates its discounted count with the lower-order probability,
    weighted by the total mass discounted from its context.
    """
    keys, tokens, offsets = _ngram_keys_by_position(batch)
    padded_lengths = np.diff(offsets)
    lengths = np.diff(offsets) - (ORDER - 1)
    model_ids, text_model_idx = np.unique(batch["model"], return_inverse=True)
    token_model_idx, (empty_context_keys, shape_keys) = text_model_idx.repeat(
        padded_lengths
    ), _model_keys(model_ids)
    model_stats = lookup.values(empty_context_keys, *_STAT_COLUMNS[1:])
    # The end-of-text token is in the vocabulary but has no shape.
    vocab_sizes, (shape_counts,) = sum(model_stats[1:]), lookup.values(
        shape_keys.ravel(), "count"
    )
    shape_probs = (shape_counts + 1) / np.repeat(vocab_sizes - 1 + _SHAPES, _SHAPES)
    context_stats = [
        column[text_model_idx].repeat(padded_lengths) for column in model_stats
    ]
    for order, order_keys in enumerate(keys, start=1):
        count, *next_context_stats = lookup.values(
            order_keys, *_STAT_COLUMNS[: 1 if order == ORDER else None]
        )
        order_discounts, (total, *successor_counts) = (
            discounts[model_ids, order],
            context_stats,
        )
        if order == 1:
            shape_idx = token_model_idx * _SHAPES + (tokens >> _HASH_BITS).view(
                np.int64
            )
            probs = (
                np.where(count > 0, 1, shape_probs[shape_idx])
                / (vocab_sizes + 1)[token_model_idx]
            )
        backoff_mass = sum(
            order_discounts[text_model_idx, k].repeat(padded_lengths) * n
            for k, n in enumerate(successor_counts, 1)
        )
        discounted_count = count - order_discounts.take(
            token_model_idx * order_discounts.shape[1] + np.minimum(count, 3)
        )
        probs = np.where(
            total > 0,
            (discounted_count + backoff_mass * probs) / np.maximum(total, 1),
            probs,
        )
        context_stats = [np.roll(column, 1) for column in next_context_stats]
    probs = np.delete(probs, offsets[:-1, None] + np.arange(ORDER - 1))
    perplexity = np.exp(
        sum_by_row(-np.log(probs), lengths_to_offsets(lengths), np.float64) / lengths
    )
    return pa.array(
        perplexity, mask=(lengths == 1) | (vocab_sizes[text_model_idx] == 0)
    )


def _model_keys(model_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's empty-context key and a row of all its shape keys."""
    model_ids = model_ids.astype(np.uint64)
    token_grid, model_grid = np.meshgrid(
        np.arange(_SHAPES, dtype=np.uint64) << _HASH_BITS, model_ids
    )
    return _keys(model_ids[None]), _shape_keys(np.stack([model_grid, token_grid]))


def _ngram_keys_by_position(
    batch: pa.RecordBatch,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute n-gram keys at each position of the concatenated texts, including boundary tokens.

    Returns the keys of the n-grams ending at each position (lowest order first), the tokens and the
    per-text offsets. An n-gram's context ends one position earlier.
    """
    tokens, offsets = _add_boundary_tokens(batch)
    model_hashes = mix(batch["model"].to_numpy().astype(np.uint64) + ODD_MULTIPLIER)
    token_hashes = mix(tokens)
    rolling_hashes = [
        (model_hashes * ODD_MULTIPLIER).repeat(np.diff(offsets)) + token_hashes
    ]
    for _ in range(ORDER - 1):
        next_hashes = np.roll(rolling_hashes[-1], 1)
        next_hashes *= ODD_MULTIPLIER
        next_hashes += token_hashes
        rolling_hashes.append(next_hashes)
    return (
        [
            np.right_shift(hashes, 1, out=hashes).view(np.int64)
            for hashes in rolling_hashes
        ],
        tokens,
        offsets,
    )


def _count_order(sharded_ngrams: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Aggregate the n-gram counts of one order within each shard.

    Each output row holds a partial aggregate of the counts table (``keys``), a shard's ``ngrams``
    of the next lower order, or the number of n-grams in a count-of-counts ``cell``.
    """
    binary_fields = map("{} binary".format, [*_PARTIAL_COLUMNS[1:], "ngrams"])
    schema = ", ".join(["shard long", *binary_fields, "cell long, n_ngrams long"])
    arrow_schema = prepare_arrow_schema(sharded_ngrams.sparkSession, schema)

    def count_shard(shard_rows: pa.Table) -> pa.Table:
        partials = pa.Table.from_batches(
            [deserialize_batch(payload) for payload in shard_rows["ngrams"]]
        )
        *ngram_columns, partial_counts = (
            column.to_numpy() for column in partials.columns
        )
        ngrams, keys, inverse = _deduplicate_ngrams(np.stack(ngram_columns))
        count = np.bincount(inverse, partial_counts).astype(np.int64)
        zeros = np.zeros_like(count)
        is_low_count = count < _COUNT_OF_COUNTS_SHAPE[-1]
        context_stats = [zeros, count, count == 1, count == 2, count > 2]
        zero_context_stats = [zeros] * 4
        cells = np.ravel_multi_index(
            (ngrams[0, is_low_count].view(np.int64), order, count[is_low_count]),
            _COUNT_OF_COUNTS_SHAPE,
        )
        outputs = [
            (
                _PARTIAL_COLUMNS,
                aggregate_by_shard(keys, [count, *zero_context_stats], n_shards),
            ),
            (
                _PARTIAL_COLUMNS,
                aggregate_by_shard(_keys(ngrams[:-1]), context_stats, n_shards),
            ),
            (("cell", "n_ngrams"), list(np.unique(cells, return_counts=True))),
        ]
        if order > 1:
            outputs.append(
                (("shard", "ngrams"), _count_ngrams_by_shard(_suffix(ngrams), n_shards))
            )
        else:
            outputs.append(
                (
                    _PARTIAL_COLUMNS,
                    aggregate_by_shard(
                        _shape_keys(ngrams), [zeros + 1, *zero_context_stats], n_shards
                    ),
                )
            )
        tables = [
            pa.table(data, schema=pa.schema(map(arrow_schema.field, names)))
            for names, data in outputs
        ]
        return pa.concat_tables(
            [arrow_schema.empty_table(), *tables], promote_options="default"
        )

    return sharded_ngrams.groupBy("shard").applyInArrow(count_shard, schema)


def _count_ngrams_by_shard(ngrams: np.ndarray, n_shards: int) -> list:
    """Return one row per shard with its distinct n-grams and their counts."""
    ngrams, keys, inverse = _deduplicate_ngrams(ngrams)
    names = [*map(str, range(len(ngrams))), "count"]
    model_ids = pa.array(ngrams[0], pa.uint16())
    count = pa.array(np.bincount(inverse), pa.uint32())
    return partition_batch(
        pa.record_batch([model_ids, *ngrams[1:], count], names), keys, n_shards
    )


def _estimate_discounts(cell_counts: DataFrame) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+, per model and order."""
    cell_totals = cell_counts.groupBy("cell").agg(F.sum("n_ngrams"))
    cells, n_ngrams = (column.to_numpy() for column in cell_totals.toArrow().columns)
    count_of_counts = np.zeros(_COUNT_OF_COUNTS_SHAPE)
    count_of_counts.flat[cells] = n_ngrams
    k = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = count_of_counts[..., 1:2] / (
            count_of_counts[..., 1:2] + 2 * count_of_counts[..., 2:3]
        )
        estimates = (
            k - (k + 1) * scale * count_of_counts[..., 2:] / count_of_counts[..., 1:4]
        )
    is_valid = ((estimates > 0) & (estimates < k)).all(axis=-1, keepdims=True)
    return np.insert(np.where(is_valid, estimates, _FALLBACK_DISCOUNTS), 0, 0, axis=-1)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened tokens and the token count of each text."""
    data, offsets = flatten_binary(batch["text"])
    words = find_words(data, offsets, non_whitespace_mask(data))
    row_indices = offsets_to_row_indices(words.offsets)
    positions = np.arange(len(words.hashes))
    repeats = positions - np.maximum.accumulate(
        positions * run_start_mask(words.hashes, row_indices)
    )
    hashes = (
        mix(words.hashes + repeats.view(np.uint64) * ODD_MULTIPLIER) >> 64 - _HASH_BITS
    )
    shapes = np.bitwise_or.reduceat(_CHARACTER_CLASSES[data], words.starts)
    shapes[repeats > 0] |= _REPEAT
    return shapes.astype(np.uint64) << _HASH_BITS | hashes, np.diff(words.offsets)


def _tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort the batch by ``model`` and replace ``text`` with dictionary-encoded ``tokens``.

    The dictionary is the concatenation of each model's distinct tokens.
    """
    batch = batch.sort_by("model")
    indices = []
    vocabs = []
    lengths = []
    for model_batch in _split_by_model(batch):
        tokenized = map(_tokens, slice_batch(model_batch, "text", _BYTES_PER_SLICE))
        hashes, counts = map(np.concatenate, zip(*tokenized))
        encoded = pa.array(hashes).dictionary_encode()
        indices.append(encoded.indices.to_numpy() + sum(map(len, vocabs)))
        vocabs.append(encoded.dictionary)
        lengths.append(counts)
    encoded = pa.DictionaryArray.from_arrays(
        np.concatenate(indices), pa.concat_arrays(vocabs)
    )
    tokens = to_list_array(encoded, lengths_to_offsets(np.concatenate(lengths)))
    return batch.drop_columns("text").append_column("tokens", tokens)


def _split_by_model(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    bounds = run_offsets(batch["model"].to_numpy())
    return (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def _token_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return slice_batch(batch, "tokens", _TOKENS_PER_SLICE)


def _add_boundary_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with begin and end tokens, and return the tokens and per-text offsets."""
    tokens = batch["tokens"].flatten()
    bounds = lengths_to_offsets(batch["tokens"].value_lengths())
    offsets = bounds + ORDER * np.arange(len(bounds))
    begins = offsets[:-1, None] + np.arange(ORDER - 1)
    ends = offsets[1:] - 1
    padded = np.empty(offsets[-1], np.uint64)
    is_word = np.ones(offsets[-1], bool)
    padded[begins], padded[ends], is_word[begins], is_word[ends] = (
        _BEGIN,
        _END,
        False,
        False,
    )
    padded[is_word] = tokens.dictionary.to_numpy().take(tokens.indices.to_numpy())
    return padded, offsets


def _trigrams(batch: pa.RecordBatch, wave: int, n_waves: int) -> np.ndarray:
    """Return the trigrams whose last token (a word or end-of-text marker) belongs to ``wave``."""
    tokens, offsets = _add_boundary_tokens(batch)
    ends = np.flatnonzero(
        (tokens // n_waves * n_waves + wave == tokens) & (tokens != _BEGIN)
    )
    model_ids = (
        batch["model"]
        .to_numpy()
        .astype(np.uint64)
        .repeat(np.diff(ends.searchsorted(offsets)))
    )
    return np.stack(
        [model_ids, *(tokens[ends - lag] for lag in reversed(range(ORDER)))]
    )


def _keys(ngrams: np.ndarray) -> np.ndarray:
    """Return a non-negative polynomial hash of each n-gram's bit-mixed model ID and tokens."""
    hashes = mix(ngrams[0] + ODD_MULTIPLIER)
    for tokens in ngrams[1:]:
        hashes *= ODD_MULTIPLIER
        hashes += mix(tokens)
    return (hashes >> 1).view(np.int64)


def _shape_keys(unigrams: np.ndarray) -> np.ndarray:
    """Return the model-specific shape key of each token."""
    model_ids, tokens = unigrams
    return _keys(
        np.stack([model_ids, np.full_like(model_ids, _OF_SHAPE), tokens >> _HASH_BITS])
    )


def _deduplicate_ngrams(
    ngrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, their sorted keys and the inverse index of each input n-gram."""
    keys, inverse = factorize_keys(_keys(ngrams))
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return ngrams.take(unique_indices, axis=1), keys, inverse


def _suffix(ngrams: np.ndarray) -> np.ndarray:
    """Drop the first token of each n-gram."""
    return np.delete(ngrams, 1, axis=0)


def _build_character_classes() -> np.ndarray:
    """Build a lookup table from byte value to character-class bit.

    The classes are lowercase or non-ASCII, uppercase, digit, ``,;:``, ``.``, ``!?`` and other.
    """
    predicates = (
        lambda c: c.islower() or not c.isascii(),
        str.isupper,
        str.isdigit,
        ",;:".__contains__,
        ".".__contains__,
        "!?".__contains__,
        bool,
    )
    class_bits = [
        next(
            1 << bit for bit, predicate in enumerate(predicates) if predicate(chr(byte))
        )
        for byte in range(256)
    ]
    return np.array(class_bits, np.uint8) * non_whitespace_mask(np.arange(256))


_CHARACTER_CLASSES = _build_character_classes()
