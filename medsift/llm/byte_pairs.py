"""Byte-level BPE using dynamic programming over prefixes.

For each byte of a text, the *prefix table* stores the unique valid last token of its piece up to
that byte (see :mod:`medsift.llm.merges`). Token ids are recovered by backtracking through the
table. Entries never depend on later bytes, so an append computes only the new entries, and an edit
recomputes entries only up to the end of the edited word.
"""

from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from medsift.llm.arrays import (
    to_binary_array,
    flatten_binary,
    flatten_list,
    to_list_array,
    lengths_to_offsets,
)
from medsift.llm.merges import NO_TOKEN, Merges, TokenizerFile, read_ranks
from medsift.llm.tasks import map_slices, select_texts
from medsift.llm.word_memo import WordCache, find_word_boundaries

# Published pre-tokenization pattern for the rank files. Each match (piece) is encoded separately.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 4 * 1024 * 1024
# Below this many pieces, a vectorized step is slower than looping over the pieces.
_MIN_VECTORIZED_PIECES = 64
_PREFIX_TABLE_SCHEMA = (
    "doc_id long, ids array<int>, text string, prefix_table array<int>"
)


def encode(docs: DataFrame, ranks_file: str, keep_table: bool = False) -> DataFrame:
    """Tokenize each text with a ``.tiktoken`` file, without special tokens.

    Returns ``doc_id`` and ``ids``. With ``keep_table``, also returns ``text`` and ``prefix_table``,
    which :func:`apply_edits` requires. Null text is treated as empty and produces no tokens. Rows
    are encoded independently, so ``doc_id`` may be null or duplicated, and empty input produces
    empty output. Time and memory are linear in the text length.
    """
    tokenizer_file = TokenizerFile(docs.sparkSession, ranks_file)

    def encode_texts(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            tokenizer_file.build(PrefixEncoder).encode(batch["text"]),
        ]

    def encode_with_tables(batch: pa.RecordBatch) -> list:
        encoder = tokenizer_file.build(PrefixEncoder)
        tables = encoder.prefix_tables(batch["text"])
        return [batch["doc_id"], encoder.read_ids(tables), batch["text"], tables]

    if keep_table:
        return map_slices(select_texts(docs), encode_with_tables, _PREFIX_TABLE_SCHEMA)
    return map_slices(
        select_texts(docs),
        encode_texts,
        "doc_id long, ids array<int>",
        size=_BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Replace ``ids`` with a binary ``decoded`` column, which may contain partial UTF-8 characters.

    Other columns pass through, but an existing ``decoded`` column is overwritten. Null ``ids``
    decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    tokenizer_file = TokenizerFile(encoded_df.sparkSession, ranks_file)
    input_df = encoded_df.drop("decoded").withColumn(
        "ids", col("ids").cast("array<int>")
    )

    def decode_ids(batch: pa.RecordBatch) -> list:
        ids, offsets = flatten_list(batch["ids"])
        tokens = tokenizer_file.build(_token_bytes).take(ids)
        if tokens.null_count:
            raise ValueError("Some ids are not in the vocabulary.")
        data, token_offsets = flatten_binary(tokens)
        return [
            *batch.drop_columns("ids").columns,
            to_binary_array(data, token_offsets[offsets]),
        ]

    schema = input_df.drop("ids").withColumn("decoded", lit(None).cast("binary")).schema
    return map_slices(input_df, decode_ids, schema, by="ids")


def apply_edits(edits: DataFrame, ranks_file: str) -> DataFrame:
    """Apply edits and re-encode incrementally, matching :func:`encode` on the edited texts.

    Each row has the columns of ``encode(keep_table=True)`` plus one edit: ``replacement`` replaces
    the characters in ``[start, end)``. Positions are zero-based and clamped to the text. A null
    ``start`` appends, a null ``end`` inserts, and a null ``replacement`` deletes.
    """
    tokenizer_file = TokenizerFile(edits.sparkSession, ranks_file)

    def edit_texts(batch: pa.RecordBatch) -> list:
        encoder = tokenizer_file.build(PrefixEncoder)
        old_entries, offsets = flatten_list(batch["prefix_table"])
        changes = batch.select(["text", "start", "end", "replacement"]).to_pylist()
        edited = [
            encoder.edit(old_entries[table_start:table_end], **change)
            for table_start, table_end, change in zip(offsets, offsets[1:], changes)
        ]
        tables = pa.array([table for _, table in edited], pa.list_(pa.int32()))
        return [
            batch["doc_id"],
            encoder.read_ids(tables),
            [text for text, _ in edited],
            tables,
        ]

    input_df = select_texts(edits, "prefix_table", "start", "end", "replacement")
    return map_slices(input_df, edit_texts, _PREFIX_TABLE_SCHEMA)


class PrefixEncoder:
    """BPE encoder that builds prefix tables using the vocabulary in a rank file."""

    def __init__(self, ranks_data: bytes):
        ranks = read_ranks(ranks_data)
        self._merges = Merges.from_ranks(ranks)
        self._byte_tokens = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        return self._memo.encode(texts)

    def prefix_tables(self, texts: pa.Array) -> pa.Array:
        """Build each text's prefix table one byte at a time, vectorized across pieces."""
        data, offsets = flatten_binary(texts)
        piece_offsets = lengths_to_offsets(
            _piece_lengths(texts.cast(pa.string()).to_pylist())
        )
        table = np.insert(self._byte_tokens[data], piece_offsets, NO_TOKEN)
        positions = piece_offsets[:-1] + np.arange(1, len(piece_offsets))
        while (
            len(positions := positions[table[positions + 1] != NO_TOKEN] + 1)
            >= _MIN_VECTORIZED_PIECES
        ):
            table[positions] = self._merges.last_tokens(
                table[positions], table, positions
            )
        boundaries = piece_offsets + np.arange(len(piece_offsets))
        for position, piece in zip(positions, np.searchsorted(boundaries, positions)):
            self._fill(
                table[boundaries[piece - 1] : boundaries[piece]],
                position - boundaries[piece - 1],
            )
        return to_list_array(table[table != NO_TOKEN], offsets)

    def read_ids(self, tables: pa.Array) -> pa.Array:
        """Recover token ids by backtracking from the end of each prefix table."""
        table, offsets = flatten_list(tables)
        is_token_end = np.zeros(len(table), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(active := np.flatnonzero(positions >= starts)):
            starts = starts[active]
            positions = positions[active]
            is_token_end[positions] = True
            positions = positions - self._merges.length_array[table[positions]]
        return to_list_array(
            table[is_token_end], lengths_to_offsets(is_token_end)[offsets]
        )

    def edit(
        self,
        table: np.ndarray,
        text: str,
        start: int | None,
        end: int | None,
        replacement: str | None,
    ) -> tuple[str, np.ndarray]:
        """Return the edited text and its prefix table, recomputing only entries near the edit."""
        start = len(text) if start is None else min(max(start, 0), len(text))
        suffix = text[max(start, end or 0) :]
        edited_text = text[:start] + (replacement or "") + suffix
        data = np.frombuffer(edited_text.encode(), np.uint8)
        # The split pattern uses lookahead, so a piece may now start up to two characters earlier.
        stale_start = len(text[: max(start - 2, 0)].encode())
        boundaries = find_word_boundaries(data, np.array([0, len(data)]))
        window_start = boundaries[np.searchsorted(boundaries, stale_start, "right") - 1]
        window_end = boundaries[
            np.searchsorted(boundaries[:-1], len(data) - len(suffix.encode()), "right")
        ]

        piece_offsets = lengths_to_offsets(
            _piece_lengths([data[window_start:window_end].tobytes().decode()])
        )
        entries = np.append(
            table[window_start:stale_start],
            self._byte_tokens[data[stale_start:window_end]],
        )
        window = np.insert(entries, piece_offsets, NO_TOKEN)
        self._fill(
            window,
            stale_start
            - window_start
            + np.searchsorted(piece_offsets, stale_start - window_start, "right"),
        )
        unchanged = table[len(table) - (len(data) - window_end) :]
        return edited_text, np.concatenate(
            [table[:window_start], window[window != NO_TOKEN], unchanged]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(lambda words: self.read_ids(self.prefix_tables(words)))

    def _fill(self, table: np.ndarray, start: int) -> None:
        """Replace each byte token from ``start`` onward with its prefix's last token, in place.

        Each piece must be preceded by a ``NO_TOKEN`` sentinel.
        """
        entries = table[:start].tolist()
        for token in table[start:].tolist():
            if token != NO_TOKEN:
                token = self._merges.last_token(
                    token, lambda lookback: entries[-lookback]
                )
            entries.append(token)
        table[:] = entries


def _piece_lengths(texts: list[str]) -> list[int]:
    replacements = _unsupported_char_replacements()
    normalized_texts = (
        text if text.isascii() else text.translate(replacements) for text in texts
    )
    return [
        len(piece.encode())
        for text in normalized_texts
        for piece in SPLIT_PATTERN.findall(text)
    ]


@cache
def _unsupported_char_replacements() -> dict[int, str]:
    """Map letters and numbers missing from tiktoken's Unicode to symbols of equal UTF-8 length."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    alphanumerics = regex.sub(r"[^\p{L}\p{N}]+", "", all_chars)
    ranks = {bytes([value]): value for value in range(256)}
    probe = tiktoken.Encoding(
        "", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=ranks, special_tokens={}
    )
    unsupported = set(alphanumerics) - set(
        bytes(probe.encode_ordinary(alphanumerics)).decode()
    )
    return {
        ord(character): "$§€🙂"[len(character.encode()) - 1]
        for character in unsupported
    }


def _token_bytes(ranks_data: bytes) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in read_ranks(ranks_data).items()}
    return pa.array(
        map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
    )
