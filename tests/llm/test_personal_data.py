"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest

from medsift.llm import queries
from medsift.llm.personal_data import find_personal_data, find_spans, redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_dataframe,
    random_strings,
    read_table_rows,
    with_edge_case_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_PII = [
    ("email", "jo.doe [at] example [dot] org"),
    ("email", "jo(AT)example(.)org"),
    ("email", "jo dot doe at example dot org"),
    ("email", "jo AT example.org"),
    ("email", "jo77 at example.org"),
    ("email", "jo @ example.org"),
    ("email", "jo@example punkt de"),
    ("email", "j\N{CYRILLIC SMALL LETTER O}e@ex\N{CYRILLIC SMALL LETTER A}mple.org"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "jo\N{ZERO WIDTH SPACE}@exam\N{SOFT HYPHEN}ple.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "192 dot 0 dot 2 dot 17"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("card", "four one one one 1111 1111 one one one ONE"),
    ("card", "𝟒𝟏𝟏𝟏–１１１１–١١١١–1111"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "+49 drei null fünf fünf fünf 0 1 4 3"),
]
NON_PII_TEXTS = [
    "Look at example.com for one or two ideas, three at most.",
    "We met at 10.30 at the point of sale. At. Dot.",
    "un un un un deux",
    "the answer is at Version 2.0. Then we go on",
]


def reference_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_unobfuscated_spans_match_reference_on_random_strings():
    fragments = [*"a_@@...+- ()0é", "1.", "25", "256", "+1", "555", "4111111111111111"]
    fragments += ["b.c", " at ", "one "]
    for text in random_strings(20_000, 0, fragments, longest=24):
        assert [
            span[:3] for span in find_spans(text) if not span.disguised
        ] == reference_spans(text)


@pytest.mark.parametrize(("kind", "written"), OBFUSCATED_PII)
def test_obfuscated_span_offsets_refer_to_original_text(kind, written):
    prefix = "🙂 ｗｉｄｅ\N{ZERO WIDTH SPACE} (dot) text; write to: "
    assert find_spans(f"{prefix}{written}, thanks") == [
        (kind, len(prefix), len(prefix) + len(written), True)
    ]


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_non_pii_text_has_no_spans(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a.", "one ", "a dot ", "+1", "a at ", "[ "]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans("@ 1 " + unit * 100_000)
    assert time.process_time() - start_time < 10


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    mixed_text = "Mail jo@example.org or a [at] example [dot] org from 192.0.2.17."
    texts = [
        *(obfuscated for _, obfuscated in OBFUSCATED_PII),
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        mixed_text,
    ]
    rows = with_edge_case_rows(texts)
    docs_df = make_dataframe(spark, rows, "spans")
    assert to_multiset(find_personal_data(docs_df)) == to_multiset(
        (doc_id, find_spans(text or "")) for doc_id, text in rows
    )

    redactions = {
        obfuscated: f"[{kind.upper()}]" for kind, obfuscated in OBFUSCATED_PII
    }
    redactions[mixed_text] = "Mail [EMAIL] or [EMAIL] from [IP]."
    assert to_multiset(redact(docs_df)) == to_multiset(
        (doc_id, redactions.get(text, text), "unrelated") for doc_id, text in rows
    )


def test_personal_data_query_matches_reference(spark, corpus_dir):
    expected = []
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert to_multiset(queries.personal_data_spans(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_personal_data(make_dataframe(spark, [])).count()
        == redact(make_dataframe(spark, [])).count()
        == 0
    )
