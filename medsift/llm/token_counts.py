"""Count tokens without materializing them, using a tokenizer compiled to finite-state transducers.

The first transducer implements the split pattern and marks word ends. The second implements the
merge rules: each transition is weighted by the number of tokens it finalizes, and a text's token
count is the sum along its path. Both are vectorized over all chunks of a batch; see
:mod:`medsift.llm.transducers`.
"""

import json
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from medsift.llm.arrays import decode_utf8, flatten_binary, sum_by_row
from medsift.llm.merges import NO_TOKEN, Merges, TokenizerFile
from medsift.llm.tasks import map_slices, select_texts
from medsift.llm.transducers import LazyTransducer, transduce

# The split pattern declared in word-end BPE tokenizer files, and the contractions it matches.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Counting transducer input symbols: a byte, a word-final byte (plus 256), or dropped whitespace.
_WORD_END = 256
_IDLE = 512
# No character before U+0300 combines or changes under NFC.
_MAYBE_COMBINING_PATTERN = re.compile(r"[^\x00-\u02ff]")


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per text, matching the tokenizers library.

    The file must describe a word-end BPE: NFC, lowercasing, splitting by ``WORD_PATTERN`` and a
    suffix on each word's last byte. Other tokenizers raise a ValueError. No BOS or EOS token is
    added, and a special token in the text counts as one token.

    Null text is treated as empty and has 0 tokens. Rows are counted independently, so ids may be
    null or duplicated, and empty input gives empty output. Time and memory are linear in the text
    length, even for a single long word.
    """
    file = TokenizerFile(docs.sparkSession, tokenizer_file)
    file.build(_load_word_end_config)

    def count_batch(batch: pa.RecordBatch) -> list:
        n_bytes = np.diff(flatten_binary(batch["text"])[1])
        return [
            batch["doc_id"],
            n_bytes,
            file.build(TokenCounter).count(batch["text"].to_pylist()),
        ]

    return map_slices(
        select_texts(docs), count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


class TokenCounter:
    """Pipeline of normalizer, word splitter and counting transducer for one tokenizer file."""

    def __init__(self, tokenizer_json: bytes):
        config = _load_word_end_config(tokenizer_json)
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = _WordSplitter(tokenizer.pre_tokenizer)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        merge_counter = _MergeCounter(config["model"])
        self._counter = LazyTransducer(
            merge_counter.start, _IDLE + 1, merge_counter.follow
        )

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        plain_texts, n_special = zip(*(self._special.subn(" ", text) for text in texts))
        data, offsets = flatten_binary(
            pa.array([self._normalized(text) + " " for text in plain_texts])
        )
        return (
            sum_by_row(self._counter.outputs(self._splitter.symbols(data)), offsets)
            + n_special
        )

    def _normalized(self, text: str) -> str:
        if text.isascii() or not _MAYBE_COMBINING_PATTERN.search(text):
            return text.lower()
        return self._normalizer.normalize_str(text)


class _WordSplitter:
    """Transducer that implements ``WORD_PATTERN`` over byte classes.

    Output bit k marks the byte k positions back as a word end; bit 3 marks this byte as dropped.
    """

    _STATES = ("space", "letter", "number", "mark", "'", "'r", "'v", "'l")
    _KINDS = ("space", "letter", "number", "mark", "inside", *"'strevmld")
    _DROPPED = 8
    _UNSEEN = 255

    def __init__(self, pre_tokenizer):
        self._split = pre_tokenizer.pre_tokenize_str
        self._kinds = np.full(0x110000, self._UNSEEN, np.uint8)
        transitions = [
            self._move(state, kind) for state in self._STATES for kind in self._KINDS
        ]
        self._targets = np.array(
            [self._STATES.index(state) for state, _ in transitions], np.uint8
        )
        self._outputs = np.array([output for _, output in transitions], np.uint8)
        continuation_kinds = np.full(128, self._KINDS.index("inside"), np.uint8)
        self._byte_kinds = np.append(self._kinds_of(np.arange(128)), continuation_kinds)

    def symbols(self, data: np.ndarray) -> np.ndarray:
        """Map UTF-8 bytes to counting transducer symbols. ``data`` must end in whitespace."""
        kinds = self._byte_kinds[data]
        kinds[data >= 0xC0] = self._kinds_of(decode_utf8(data[data >= 0x80]))
        flags, _ = transduce(self._step, kinds)
        word_ends = flags.copy()
        word_ends[:-1] |= flags[1:] >> 1
        word_ends[:-2] |= flags[2:] >> 2
        symbols = data + (word_ends & 1) * np.uint16(_WORD_END)
        return np.maximum(symbols, (flags >= self._DROPPED) * np.uint16(_IDLE))

    def _step(
        self, states: np.ndarray, kinds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transition_idx = (states * len(self._KINDS) + kinds).astype(np.intp)
        return self._targets[transition_idx], self._outputs[transition_idx]

    def _move(self, state: str, kind: str) -> tuple[str, int]:
        if kind == "inside":
            return state, self._DROPPED * (state == "space")
        if state + kind in CONTRACTIONS:
            return "space", 1
        if state + kind in self._STATES:
            return state + kind, 0
        if state == "'":
            return self._move("mark", kind)
        if state.startswith("'"):
            target, output = self._move("letter", kind)
            return target, output | 4
        category = "mark" if kind == "'" else "letter" if len(kind) == 1 else kind
        if category == state and category in ("letter", "mark"):
            return state, 0
        output = 2 * (state != "space") | self._DROPPED * (kind == "space")
        return kind if kind == "'" else category, output

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._kinds[code_points] == self._UNSEEN]
        ).tolist():
            self._kinds[code_point] = self._KINDS.index(self._probe(chr(code_point)))
        return self._kinds[code_points]

    def _probe(self, character: str) -> str:
        """Classify a character with the library's pre-tokenizer, to match its Unicode version."""
        if character in self._KINDS:
            return character
        if not self._split(character):
            return "space"
        if len(self._split(character * 2)) == 2:
            return "number"
        return "letter" if len(self._split("a" + character)) == 1 else "mark"


class _MergeCounter:
    """Deterministic weighted transducer that implements the BPE merge rules.

    A state lists the candidate start positions of an incomplete token in the current word. Each
    candidate holds the symbols read since then (as a vocabulary trie node), the preceding token and
    the count of pending tokens up to that position. A transition emits the minimum pending count.
    Token length is bounded, so the number of states is finite.
    """

    _ROOT = 0

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        merges = {(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in pairs}
        if list(merges.values()) != sorted(merges.values()):
            raise ValueError("Token ids must follow the order of the merges.")
        self._merges = Merges(merges, max(vocabulary.values()) + 1)
        alphabet = _bytes_to_unicode()
        self._tokens = [
            vocabulary[char + end] for end in ("", suffix) for char in alphabet
        ]

        token_symbols = {token: (symbol,) for symbol, token in enumerate(self._tokens)}
        self._children, self._depths = {}, [0]
        for (left, right), token in merges.items():
            token_symbols[token], node = (
                token_symbols[left] + token_symbols[right],
                self._ROOT,
            )
            for depth, symbol in enumerate(token_symbols[token][:-1], start=1):
                node = self._children.setdefault(
                    node * _WORD_END + symbol, len(self._depths)
                )
                if node == len(self._depths):
                    self._depths.append(depth)
        self.start = array("i", [self._ROOT, NO_TOKEN, 0]).tobytes()

    def follow(self, state: bytes, symbol: int) -> tuple[bytes, int]:
        """Return the next state and the number of tokens emitted."""
        if symbol == _IDLE:
            return self.start, 0
        values = array("i", state)
        nodes = values[::3]
        prev_tokens = values[1::3]
        pending_counts = values[2::3]
        lengths = [self._depths[node] + 1 for node in nodes]
        prev_token_by_length = dict(zip(lengths, prev_tokens))
        token = self._merges.last_token(
            self._tokens[symbol], prev_token_by_length.__getitem__
        )
        count = pending_counts[lengths.index(self._merges.lengths[token])] + 1
        if symbol >= _WORD_END:
            return self.start, count

        next_state = [self._ROOT, token, count]
        for node, prev_token, pending in zip(nodes, prev_tokens, pending_counts):
            if child := self._children.get(node * _WORD_END + symbol):
                next_state += (child, prev_token, pending)
        # No token can start before the earliest candidate, so discard its preceding token.
        next_state[-2] = NO_TOKEN
        emitted = min(next_state[2::3])
        next_state[2::3] = [pending - emitted for pending in next_state[2::3]]
        return array("i", next_state).tobytes(), emitted


def _bytes_to_unicode() -> list[str]:
    """Map the 256 bytes to vocabulary characters: printable ones as is, others from U+0100 up."""
    replacements = map(chr, range(256, 512))
    printable = (chr(value).isprintable() and value != 0x20 for value in range(256))
    return [
        chr(value) if is_printable else next(replacements)
        for value, is_printable in enumerate(printable)
    ]


def _load_word_end_config(tokenizer_json: bytes) -> dict:
    config = json.loads(tokenizer_json)
    normalizers = (config.get("normalizer") or {}).get("normalizers", [])
    pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    unsupported_options = ("single_word", "normalized")
    if (
        [step["type"] for step in normalizers] != ["NFC", "Replace", "Lowercase"]
        or (normalizers[1]["pattern"], normalizers[1]["content"])
        != ({"Regex": r"\s+"}, " ")
        or [step.get("pattern") for step in pre_tokenizers]
        != [{"Regex": WORD_PATTERN}, None]
        or pre_tokenizers[1].get("use_regex", True)
        or not config["model"].get("end_of_word_suffix")
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError("Only a lower-casing word-end BPE tokenizer can be compiled.")
    return config
