import hashlib
import re

import pytest

from medsift.llm.fingerprints import compare_versions, fingerprint
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_dataframe,
    random_strings,
    with_edge_case_rows,
)


def sha256(*parts):
    return hashlib.sha256(":".join(parts).encode()).hexdigest()


def split_paragraphs(text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    return [re.findall(r"(?a)[^.!?]*[.!?]+\s*|[^.!?]+", line) for line in lines]


def root_of(text):
    sections = [[]]
    for sentences in split_paragraphs(text):
        sections[-1].append(sha256("paragraph", *map(sha256, sentences)))
        if sections[-1][-1][0] in "01" or sentences in (["\n"], ["\r\n"]):
            sections.append([])
    return sha256(
        "root", *(sha256("section", *section) for section in sections if section)
    )


def dice_coefficient(left_text, right_text):
    left, right = (
        {sentence for paragraph in split_paragraphs(text) for sentence in paragraph}
        for text in (left_text, right_text)
    )
    return 2 * len(left & right) / (len(left) + len(right)) if left or right else 1.0


def test_fingerprints_match_reference_merkle_roots_without_collisions(spark):
    texts = [
        *random_strings(300, 0, ["a", ". ", "\n", " ", "?"]),
        "One line.\n" * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = with_edge_case_rows(texts)
    result_df = fingerprint(make_dataframe(spark, rows, "tree", "fingerprint")).select(
        "doc_id", "fingerprint"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, root_of(text)) for doc_id, text in rows
    )
    assert len(set(map(root_of, texts))) == len({text or "" for text in texts})


def test_compare_versions_locates_edited_paragraphs(spark):
    lines = [f"Paragraph {i}. It has two sentences, {i}.\n" for i in range(3000)]
    versions = {
        "same": (lines, []),
        "replaced": ([*lines[:30], "Changed.\n", *lines[31:]], [31]),
        "inserted": (["New.\n", *lines[:2000], "New.\n", *lines[2000:]], [1, 2002]),
        "removed": (lines[:10] + lines[11:], []),
        "rewritten": ([line.upper() for line in lines], list(range(1, 3001))),
    }
    rows = [
        (name, "".join(lines), "".join(new_lines))
        for name, (new_lines, _) in versions.items()
    ]
    pairs_df = spark.createDataFrame(
        [*rows, ("null", None, "")], "name string, old string, new string"
    )
    for row in compare_versions(
        pairs_df.selectExpr("*", "0 AS new_changes"), "old", "new"
    ).collect():
        assert row.new_changes == versions.get(row.name, (None, []))[1]
        assert row.new_likeness == pytest.approx(dice_coefficient(row.old, row.new))
        assert (row.old_fingerprint == row.new_fingerprint) == (
            row.name in ("same", "null")
        )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint(make_dataframe(spark, [])).count() == 0
