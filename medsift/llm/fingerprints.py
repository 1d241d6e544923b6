"""Merkle trees of documents, built using only Spark SQL functions.

Text is split losslessly into paragraphs after each line break, and then into sentences. A
paragraph's digest is the SHA-256 of its sentence digests; sections hash their paragraph digests,
and the root hashes the section digests. Section boundaries are content-defined: a section ends
after a blank line and after about one in eight paragraphs, selected by digest, so an edit can only
move its own section boundary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)


def merkle_tree(text: Column) -> Column:
    """Build a Merkle tree as a struct of ``root`` and ``sections``.

    Each section has a ``digest``, the 1-based number of its ``first`` paragraph and its
    ``paragraphs``. Each paragraph has a ``digest``, ``n_chars`` and the digests of its
    ``sentences``. Null is treated as empty text, which has no sections.
    """
    lines = regexp_extract_all(coalesce(text, lit("")), lit(r"[^\n]*+\n|[^\n]++"), 0)
    sections = _let(transform(lines, _build_paragraph_node), _build_section_nodes)
    return _let(sections, _build_root_node)


def leaves(tree: Column) -> Column:
    """Return the distinct sentence digests of a tree, hashed to 64 bits."""
    sentences = flatten(flatten(tree["sections"]["paragraphs"])["sentences"])
    return array_distinct(transform(sentences, lambda digest: xxhash64(digest)))


def dice_similarity(left_leaves: Column, right_leaves: Column) -> Column:
    """Return the Dice similarity of two trees' :func:`leaves` (1 for equal texts, even empty)."""
    n_shared = size(array_intersect(left_leaves, right_leaves))
    return coalesce(
        try_divide(2 * n_shared, size(left_leaves) + size(right_leaves)), lit(1.0)
    )


def changed_paragraphs(tree: Column, other_tree: Column) -> Column:
    """Return the numbers of the paragraphs in ``tree`` that differ from ``other_tree``.

    Only differing sections are searched. A paragraph is reported if it is missing from the other
    tree's differing sections, so one that moved between those sections is not reported.
    """

    def find_changed_sections(left: Column, right: Column) -> Column:
        return _find_unmatched_nodes(left["sections"], right["sections"]["digest"])

    def number_paragraphs(section: Column) -> Column:
        return transform(
            section["paragraphs"],
            lambda paragraph, idx: struct(
                paragraph["digest"].alias("digest"),
                (section["first"] + idx).alias("number"),
            ),
        )

    other_digests = flatten(find_changed_sections(other_tree, tree)["paragraphs"])[
        "digest"
    ]
    candidates = flatten(
        transform(find_changed_sections(tree, other_tree), number_paragraphs)
    )
    return _let(
        candidates,
        lambda paragraphs: _find_unmatched_nodes(paragraphs, other_digests)["number"],
    )


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the root digest) and ``tree`` for each row.

    Fingerprints match only for identical texts. Null text is treated as empty. IDs are passed
    through and may be null or duplicated. Empty input produces an empty result.
    """
    trees = _with_non_inlined_column(
        docs.select("doc_id", "text"), "tree", merkle_tree(col("text"))
    )
    return trees.select("doc_id", col("tree.root").alias("fingerprint"), "tree")


def compare_versions(df: DataFrame, original_col: str, *version_cols: str) -> DataFrame:
    """Compare the text in ``original_col`` with each of ``version_cols`` in the same row.

    Adds ``<name>_fingerprint`` for every compared column. Each version also gets
    ``<name>_likeness`` (Dice similarity) and ``<name>_changes`` (its :func:`changed_paragraphs`).
    Existing columns with these names are overwritten. Null text is treated as empty.
    """
    text_cols = [original_col, *version_cols]
    temp_prefix = "_" * max(map(len, df.columns))
    trees_col = f"{temp_prefix}trees"
    leaves_col = f"{temp_prefix}leaves"
    df = _with_non_inlined_column(
        df, trees_col, array(*(merkle_tree(col(name)) for name in text_cols))
    )
    df = _with_non_inlined_column(df, leaves_col, transform(trees_col, leaves))
    new_cols = {
        f"{name}_fingerprint": col(trees_col)[idx]["root"]
        for idx, name in enumerate(text_cols)
    }
    for idx, name in enumerate(version_cols, start=1):
        new_cols[f"{name}_likeness"] = dice_similarity(
            col(leaves_col)[0], col(leaves_col)[idx]
        )
        new_cols[f"{name}_changes"] = changed_paragraphs(
            col(trees_col)[idx], col(trees_col)[0]
        )
    return df.withColumns(new_cols).drop(trees_col, leaves_col)


def _build_paragraph_node(line: Column) -> Column:
    sentences = regexp_extract_all(line, lit(r"[^.!?]*+[.!?]++\s*+|[^.!?]++"), 0)
    return _let(
        transform(sentences, lambda sentence: sha2(sentence, 256)),
        lambda digests: struct(
            _digest("paragraph", digests).alias("digest"),
            length(line).alias("n_chars"),
            line.isin("\n", "\r\n").alias("blank"),
            digests.alias("sentences"),
        ),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def mark_section_end(paragraph: Column, idx: Column) -> Column:
        is_boundary = (
            paragraph["blank"]
            | (paragraph["digest"] < "2")
            | (idx + 1 == size(paragraphs))
        )
        return when(is_boundary, idx + 1)

    def split_sections(ends: Column) -> Column:
        def build_section(end: Column, idx: Column) -> Column:
            start = coalesce(get(ends, idx - 1), lit(0))
            section_paragraphs = transform(
                sequence(start, end - 1), lambda i: get(paragraphs, i)
            )
            return _let(
                section_paragraphs,
                lambda children: struct(
                    _digest("section", children["digest"]).alias("digest"),
                    (start + 1).alias("first"),
                    children.alias("paragraphs"),
                ),
            )

        return transform(ends, build_section)

    return _let(
        F.filter(transform(paragraphs, mark_section_end), lambda end: end.isNotNull()),
        split_sections,
    )


def _build_root_node(sections: Column) -> Column:
    return struct(
        _digest("root", sections["digest"]).alias("root"), sections.alias("sections")
    )


def _find_unmatched_nodes(nodes: Column, digests: Column) -> Column:
    """Return the nodes whose digest is not in ``digests``, via sort-merge to avoid O(n^2) work."""

    def make_entry(digest: Column, idx: Column) -> Column:
        return struct(digest.alias("digest"), idx.alias("place"))

    node_entries = transform(nodes, lambda node, idx: make_entry(node["digest"], idx))
    merged = sort_array(
        concat(
            transform(digests, lambda digest: make_entry(digest, lit(-1))), node_entries
        )
    )

    def find_unmatched_indices(entries: Column) -> Column:
        def mark_run_start(entry: Column, i: Column) -> Column:
            return when(~entry["digest"].eqNullSafe(get(entries, i - 1)["digest"]), i)

        def collect_indices(starts: Column) -> Column:
            def expand_unmatched_run(start: Column, run_idx: Column) -> Column:
                end = coalesce(get(starts, run_idx + 1), size(entries))
                indices = transform(
                    sequence(start, end - 1), lambda i: get(entries, i)["place"]
                )
                return when(get(entries, start)["place"] >= 0, indices).otherwise(
                    array()
                )

            return sort_array(flatten(transform(starts, expand_unmatched_run)))

        return _let(
            F.filter(transform(entries, mark_run_start), lambda i: i.isNotNull()),
            collect_indices,
        )

    return transform(_let(merged, find_unmatched_indices), lambda idx: get(nodes, idx))


def _digest(level: str, children: Column) -> Column:
    return sha2(concat_ws(":", lit(level), children), 256)


def _let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that the optimizer cannot inline into downstream expressions."""
    return df.withColumn(name, explode_outer(array(value)))
