"""Filter and deduplicate documents using an operator's results, preserving all columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, shiftright, struct

from medsift.llm.tasks import staged, text_hash
from medsift.operators.skew import (
    MAX_BROADCAST_BYTES,
    lookup_join,
    materialize_with_size,
)
from medsift.workspace import materialize_with_metrics


class IdSet:
    """A set of non-null ``doc_id`` values, stored as one bitmask per 64 consecutive ids.

    Membership is exact, and for dense ids the table is much smaller than one row per id.
    """

    def __init__(self, ids: DataFrame):
        self._masks, self._size = materialize_with_size(
            ids.select(col("doc_id").cast("long"))
            .groupBy(shiftright("doc_id", 6).alias("id_range"))
            .agg(expr("bit_or(1L << int(doc_id & 63)) AS id_mask"))
        )

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set. Requires ``doc_id`` and ``text_hash`` columns.

        If the join needs a shuffle, the result is materialized to avoid repeating it on reuse.
        """
        keyed = rows.withColumn("id_range", shiftright("doc_id", 6))
        joined = lookup_join(keyed, self._masks, ["id_range"], "text_hash", self._size)
        matched = joined.filter("getbit(id_mask, int(doc_id & 63)) = 1").select(
            *rows.columns
        )
        return matched if self._size <= MAX_BROADCAST_BYTES else staged(matched)


def drop_rejected(docs: DataFrame, rejected: DataFrame, *extra_keys: str) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, ``text_hash`` and ``extra_keys``.

    The join is null-safe. A small ``rejected`` table is broadcast to avoid shuffling the texts.
    """
    return _join_on_row_key(docs, rejected, "left_anti", *extra_keys)


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the lowest-id row of each group from :func:`~medsift.llm.jaccard.find_jaccard_groups`.

    Ungrouped rows are all kept. Within a group, ties on id are broken by the lowest
    ``text_hash``, and exact duplicates are reduced to one row.
    """
    grouped = groups.filter("group_key IS NOT NULL")
    members = grouped.groupBy("group_key", "doc_id", "text_hash").count()
    first_member = F.min(
        struct(isnull("doc_id"), "doc_id", "text_hash", "count")
    ).alias("first")
    canonical, metrics = materialize_with_metrics(
        members.groupBy("group_key").agg(first_member).select("first.*"),
        repeated=expr("count_if(count > 1)"),
    )
    unique_keys = canonical.filter("count = 1").select("doc_id", "text_hash")
    retained_docs = drop_rejected(
        docs, members.select("doc_id", "text_hash").subtract(unique_keys)
    )
    if not metrics["repeated"]:
        return retained_docs
    key_col = _temp_column_name(docs)
    duplicates = _join_on_row_key(docs, canonical.filter("count > 1"), "left_semi")
    return retained_docs.union(
        duplicates.withColumn(key_col, _row_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _join_on_row_key(
    docs: DataFrame, row_keys: DataFrame, how: str, *extra_keys: str
) -> DataFrame:
    key_col = _temp_column_name(docs)
    lookup, size = materialize_with_size(
        row_keys.select(struct("doc_id", *extra_keys, "text_hash").alias(key_col))
    )
    if size <= MAX_BROADCAST_BYTES:
        lookup = broadcast(lookup)
    return docs.join(lookup, _row_key(*extra_keys) == col(key_col), how)


def _row_key(*extra_keys: str) -> Column:
    return struct(col("doc_id").cast("long").alias("doc_id"), *extra_keys, text_hash())


def _temp_column_name(docs: DataFrame) -> str:
    return "_" * max(map(len, docs.columns)) + "row"
