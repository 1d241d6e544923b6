"""Candidate pair generation for record linkage. A match depends only on the two records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from medsift.functions.reports import all_not_null
from medsift.operators.skew import lookup_join, materialize_with_size
from medsift.session import overridden, partitions_sized_for
from medsift.workspace import materialize, union_materialized, release

TILE_SIZE = 2000

# Band width as a multiple of the tolerance, so one value in four is assigned to two bands.
_BAND_WIDTH = 4
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class BlockingRule:
    """A rule that groups records matching on a subset of columns, ignoring all others.

    ``equal`` columns must be non-null and equal, ``near`` columns non-null and within their
    tolerance, and ``alike`` columns null-safe equal.
    """

    equal: Sequence[str] = ()
    near: Mapping[str, float] = field(default_factory=dict)
    alike: Sequence[str] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns referenced by the rule."""
        return (*self.equal, *self.near, *self.alike)

    @property
    def near_tests(self) -> list[str]:
        """SQL predicates comparing the ``near`` columns of records ``l`` and ``r``."""
        return [
            f"abs(l.{name} - r.{name}) <= {tolerance}"
            for name, tolerance in self.near.items()
        ]

    @property
    def tests(self) -> list[str]:
        """All SQL predicates that records ``l`` and ``r`` must satisfy to match the rule."""
        equalities = (f"l.{name} = r.{name}" for name in self.equal)
        return [
            *equalities,
            *self.near_tests,
            *(f"l.{name} <=> r.{name}" for name in self.alike),
        ]


def generate_candidate_pairs(
    records: DataFrame,
    id_column: str,
    rules: Sequence[BlockingRule],
    tile_size: int = TILE_SIZE,
    with_records: bool = False,
) -> DataFrame:
    """Return id pairs ``left`` < ``right``, once per matching rule, with its index in ``route``.

    ``near`` columns are bucketed into overlapping bands: a record is assigned to the bands of its
    value and of its value plus the tolerance. An oversized block is split into tiles of about
    ``tile_size`` records and each tile pair forms a group, so skew adds runtime but loses no pairs.

    Only the groups are materialized; the pairs are generated lazily. ``with_records`` includes
    both records as ``l`` and ``r``, so they can be compared without shuffling the pairs.
    """
    spark = records.sparkSession
    blocked_dfs = [
        _assign_blocks(records, rule, index) for index, rule in enumerate(rules)
    ]
    num_tiles = ceil(count("*") / tile_size).alias("tiles")
    with partitions_sized_for(spark, 2 * records.count()), overridden(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        blocks = reduce(DataFrame.union, (df.select("block") for df in blocked_dfs))
        oversized, size_bytes = materialize_with_size(
            blocks.groupBy("block").agg(num_tiles).filter("tiles > 1")
        )
        # Process the rules sequentially so that only one rule's shuffle is on disk at a time.
        groups = [
            materialize(
                _group_by_tile(
                    lookup_join(df, oversized, ["block"], id_column, size_bytes),
                    records.columns,
                )
            )
            for df in blocked_dfs
        ]
    release(oversized)
    tolerance_clauses = " ".join(
        f"WHEN {index} THEN {' AND '.join(rule.near_tests) or 'true'}"
        for index, rule in enumerate(rules)
    )
    ids = f"l.{id_column}, r.{id_column}"
    # Records that share a ``guest`` bit were already paired in the previous band.
    return (
        union_materialized(*groups)
        .selectExpr("route", "split", "members", "posexplode(members) AS (at, l)")
        .withColumn("start", expr("if(split = 0, at + 1, split)"))
        .filter("at < start AND start < size(members)")
        .selectExpr(
            "route", "l", "explode(slice(members, start + 1, size(members))) AS r"
        )
        .filter(f"(l.guest & r.guest) = 0 AND CASE route {tolerance_clauses} END")
        .filter(f"l.{id_column} != r.{id_column}")
        .selectExpr(
            f"least({ids}) AS left",
            f"greatest({ids}) AS right",
            "route",
            *(("l", "r") if with_records else ()),
        )
    )


def deduplicate_pairs(pairs: DataFrame, rules: Sequence[BlockingRule]) -> DataFrame:
    """Keep each pair only for the first rule it matches.

    ``pairs`` must come from :func:`generate_candidate_pairs` with ``with_records=True``.
    """
    predicates = list(
        dict.fromkeys(predicate for rule in rules for predicate in rule.tests)
    )
    rule_masks = [
        sum(1 << predicates.index(predicate) for predicate in rule.tests)
        for rule in rules
    ]
    first_rule_by_mask = [
        next(
            (
                index
                for index, mask in enumerate(rule_masks)
                if mask & match_mask == mask
            ),
            -1,
        )
        for match_mask in range(1 << len(predicates))
    ]
    match_mask = " + ".join(
        f"if({predicate}, {1 << bit}, 0)" for bit, predicate in enumerate(predicates)
    )
    return pairs.filter(
        f"route = array({', '.join(map(str, first_rule_by_mask))})[{match_mask}]"
    )


def _assign_blocks(
    records: DataFrame, rule: BlockingRule, rule_index: int
) -> DataFrame:
    """Return one row per record and ``block`` that the rule assigns it to.

    ``guest`` is a bitmask of the ``near`` columns whose value lies in the band before the block's.
    """
    df = records.filter(all_not_null(*rule.equal, *rule.near))
    overlap_mask = lit(0)
    for bit, (name, tolerance) in enumerate(rule.near.items()):
        low, high = (
            floor((col(name) + offset) / (_BAND_WIDTH * tolerance))
            for offset in (0, tolerance)
        )
        df = df.withColumn(f"{name}_band", explode(sequence(low, high)))
        overlap_mask += when(col(f"{name}_band") > low, 1 << bit).otherwise(0)
    block_key = [*rule.equal, *(f"{name}_band" for name in rule.near), *rule.alike]
    block_key += (f"isnull({name})" for name in rule.alike)
    block = expr(f"xxhash64({rule_index}, {', '.join(block_key)}) AS block")
    return df.select(
        *records.columns,
        overlap_mask.alias("guest"),
        lit(rule_index).alias("route"),
        block,
    )


def _group_by_tile(blocked_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect the ``members`` of each tile and tile pair. The second tile starts at ``split``."""
    record = struct(*columns, "guest")
    return (
        blocked_df.withColumn("tiles", expr("ifnull(tiles, 1)"))
        .withColumn("tile", pmod(xxhash64(*columns), "tiles"))
        .withColumn("other", expr("explode(sequence(0L, tiles - 1))"))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .repartition("block", "low", "high")
        .groupBy("block", "low", "high", "route")
        .agg(
            collect_list(when(expr("tile < high"), record)).alias("first"),
            collect_list(when(expr("tile = high"), record)).alias("second"),
        )
        .filter(
            "if(low = high, size(second) > 1, size(first) > 0 AND size(second) > 0)"
        )
        .selectExpr("route", "size(first) AS split", "concat(first, second) AS members")
    )
