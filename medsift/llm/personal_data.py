"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

The patterns run on both the original text and its deobfuscated form (see
:mod:`medsift.llm.disguises`). Matches in the latter are mapped back to offsets in the original.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from medsift.llm.disguises import AT_WORDS, DIGIT_WORDS, DOT_WORDS, deobfuscate
from medsift.llm.tasks import map_slices, select_texts


class Span(NamedTuple):
    """The location of a PII match as code point offsets, end exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def _is_valid_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(found) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


# The pattern and validator for each kind of PII. The lookbehinds do not affect the matches; they
# prevent the search from restarting at every character of a long word or number.
PII_DETECTORS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_valid_ipv4),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_valid_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_valid_phone),
}

# Texts that do not match contain no PII, plain or obfuscated. Arrow checks this in a single pass.
_PREFILTER_PATTERN = (
    rf"(?i)[0-9@]|[^\x00-\x7f\xc0-\xff]|\b(?:{DOT_WORDS})\b|[\[({{<] ?(?:\.|{AT_WORDS})"
    rf"|\w\.\w|\b(?:{DIGIT_WORDS})(?:[ ,.()-]{{1,2}}(?:{DIGIT_WORDS})){{3}}\b"
)
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` of each text, ordered by start and then by kind.

    Spans not flagged ``disguised`` are each kind's leftmost non-overlapping matches in the original
    text that pass validation. Obfuscated matches are added to these and never replace them.

    A null text is treated as empty and has no spans. Rows are scanned independently, so ids may be
    null or duplicated. Empty input produces empty output. Runtime is linear in the text length.
    """

    def find_in_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], list(_find_batch_spans(batch["text"]))]

    return map_slices(
        select_texts(docs), find_in_batch, f"doc_id long, spans {_SPANS_TYPE}"
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's tag. A null text stays null.
    """

    def redact_batch(batch: pa.RecordBatch) -> list:
        texts_with_spans = zip(
            batch["text"].to_pylist(), _find_batch_spans(batch["text"])
        )
        redacted = [
            _redact_spans(text, spans) if spans else text
            for text, spans in texts_with_spans
        ]
        return [
            redacted if name == "text" else batch[name] for name in batch.schema.names
        ]

    valid_utf8_df = docs.withColumn("text", make_valid_utf8("text"))
    return map_slices(valid_utf8_df, redact_batch, valid_utf8_df.schema)


def find_spans(text: str) -> list[Span]:
    """Find the plain and obfuscated PII spans in a single text."""
    deobfuscated, to_source = deobfuscate(text)
    spans = []
    for kind in PII_DETECTORS:
        plain_matches = _find_valid_matches(text, kind)
        spans += (Span(kind, *bounds) for bounds in plain_matches)
        for bounds in (
            _find_valid_matches(deobfuscated, kind) if deobfuscated != text else ()
        ):
            start, end = to_source(*bounds)
            prev_index = bisect_left(plain_matches, (start + 1,)) - 1
            if prev_index < 0 or plain_matches[prev_index][1] < end:
                spans.append(Span(kind, start, end, disguised=True))
    return sorted(spans, key=lambda span: span.start)


def _find_valid_matches(text: str, kind: str) -> list[tuple[int, int]]:
    pattern, is_valid = PII_DETECTORS[kind]
    if not re.search("@" if kind == "email" else "[0-9]", text):
        return []
    return [match.span() for match in pattern.finditer(text) if is_valid(match[0])]


def _find_batch_spans(texts: pa.Array) -> Iterator[list[Span]]:
    for text, is_candidate in zip(
        texts, pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    ):
        yield find_spans(text.as_py()) if is_candidate else []


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += (text[cursor : span.start], f"[{span.kind.upper()}]")
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
