"""Byte-pair encoding (BPE) merge rules and the prefix recurrence used by the tokenizers.

If a text tokenizes to t1 ... tn, then the text without tn tokenizes to t1 ... tn-1. Each prefix of
a text therefore has exactly one valid last token, which can be computed from the last tokens of the
shorter prefixes.
"""

import base64
import hashlib
import os
from collections.abc import Callable
from functools import cached_property
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from medsift.sources.files import FileSystemClient

MAX_TOKENIZER_BYTES = 64 * 1024 * 1024
NO_TOKEN = 1 << 30

Built = TypeVar("Built")

_tokenizer_cache: dict[tuple, object] = {}


class TokenizerFile:
    """A vocabulary file, broadcast so that executors do not need access to its path.

    A bare file name is resolved against the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str):
        if "/" not in path:
            path = os.path.join(os.environ["TOKENIZER_DIR"], path)
        content = FileSystemClient(spark, path).read_bytes(path)
        if len(content) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} has more than {MAX_TOKENIZER_BYTES} bytes.")
        self.sha256 = hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def build(self, factory: Callable[[bytes], Built]) -> Built:
        """Call ``factory`` on the file's bytes. Workers cache the latest result across tasks."""
        key = (self.sha256, factory)
        if key not in _tokenizer_cache:
            _tokenizer_cache.clear()
            _tokenizer_cache[key] = factory(self._content.value)
        return _tokenizer_cache[key]


class Merges:
    """BPE merge rules. The lowest merged token id takes priority, then the leftmost pair."""

    def __init__(self, rules: dict[tuple[int, int], int], size: int):
        self._joined = rules
        self._right_part = [NO_TOKEN] * size
        self.lengths = [1] * size
        for (left, right), token in sorted(rules.items(), key=lambda rule: rule[1]):
            if max(left, right) >= token or self._right_part[token] != NO_TOKEN:
                raise ValueError(
                    f"Token {token} is not made by one merge of two earlier tokens."
                )
            self._right_part[token] = right
            self.lengths[token] = self.lengths[left] + self.lengths[right]

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Merges":
        """Recover merge rules from ranks by merging each token's bytes until two parts remain."""
        rules = {}
        for token_bytes, token in ranks.items():
            parts = [token_bytes[i : i + 1] for i in range(len(token_bytes))]
            while len(parts) > 2:
                pair_ranks = [
                    ranks.get(left + right, NO_TOKEN)
                    for left, right in zip(parts, parts[1:])
                ]
                if min(pair_ranks) > token:
                    raise ValueError(
                        f"Token {token} cannot be made from earlier tokens."
                    )
                merge_index = pair_ranks.index(min(pair_ranks))
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            if len(parts) == 2:
                rules[ranks[parts[0]], ranks[parts[1]]] = token
        return cls(rules, max(ranks.values()) + 1)

    def last_token(self, token: int, lookback: Callable[[int], int]) -> int:
        """Return the valid last token of a prefix that ends in the single-symbol ``token``.

        ``lookback(n)`` returns the last token of the prefix that is n symbols shorter, or
        ``NO_TOKEN``. The merge candidates are the tokens on the right spine of the preceding
        token's merge tree. The new token merges with the deepest candidate for which that merge
        takes priority over the one that formed the candidate's parent.
        """
        while True:
            candidate = lookback(self.lengths[token])
            parent = NO_TOKEN
            best_token = token
            while candidate != NO_TOKEN:
                merged = self._joined.get((candidate, token), NO_TOKEN)
                if merged < parent:
                    best_token = merged
                candidate, parent = self._right_part[candidate], candidate
            if best_token == token:
                return token
            token = best_token

    def last_tokens(
        self, tokens: np.ndarray, table: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Vectorized :meth:`last_token`, where ``lookback(n)`` is ``table[positions - n]``."""
        pair_index, merged_tokens, right_part, lengths = self._arrays
        tokens, pending = tokens.astype(np.int64), np.arange(len(tokens))
        while len(pending):
            current_tokens = tokens[pending]
            candidates = table[positions[pending] - lengths[current_tokens]].astype(
                np.int64
            )
            active = np.arange(len(pending))
            parents = np.full(len(pending), NO_TOKEN)
            while len(remaining := np.flatnonzero(candidates != NO_TOKEN)):
                active = active[remaining]
                candidates = candidates[remaining]
                parents = parents[remaining]
                merged = merged_tokens[
                    pair_index.get_indexer(
                        candidates * len(lengths) + current_tokens[active]
                    )
                ]
                mergeable = np.flatnonzero(merged < parents)
                tokens[pending[active[mergeable]]] = merged[mergeable]
                candidates, parents = right_part[candidates], candidates
            pending = pending[tokens[pending] != current_tokens]
        return tokens

    @property
    def length_array(self) -> np.ndarray:
        """The number of symbols in each token."""
        return self._arrays[3]

    @cached_property
    def _arrays(self) -> tuple:
        pair_index = pd.Index(
            [left * len(self.lengths) + right for left, right in self._joined], "int64"
        )
        merged_tokens = np.array([*self._joined.values(), NO_TOKEN])
        return (
            pair_index,
            merged_tokens,
            np.array(self._right_part),
            np.array(self.lengths),
        )


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
    lines = map(bytes.split, content.splitlines())
    return {base64.b64decode(line[0]): int(line[1]) for line in lines if len(line) == 2}
