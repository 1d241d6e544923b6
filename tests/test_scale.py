"""Scalability tests for scan pruning, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id

from medsift.jobs.batch import publish_indicators
from medsift.operators import drug_names, skew
from medsift.operators.frame import to_frame
from medsift.operators.indicators import BATCH_INDICATORS, RUNNING_INDICATORS
from medsift.plans import all_queries, sql_statements
from medsift.session import overridden
from medsift.sources.tables import history
from tests.support import assert_rows, run_sql, to_tuples

QUERIES = all_queries()

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins and partition coalescing to force the large-table code paths."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    with overridden(spark, LARGE_SCALE_CONF):
        yield


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_severe_reports_uses_column_pruning_and_predicate_pushdown(
    spark, data_dirs, plan_of
):
    plan = plan_of(QUERIES["severe_reports"](spark, data_dirs["sf0.001"]))
    assert (
        "ReadSchema: struct<report_id:string,serious:string,suspect_drug:string>"
        in plan
    )
    assert re.search(r"PushedFilters: .*\(serious,Yes\)", plan)


@pytest.mark.parametrize(
    "indicators", [BATCH_INDICATORS, RUNNING_INDICATORS], ids=lambda s: s.name
)
def test_indicator_set_uses_one_scan_and_one_shuffle(
    spark, data_dirs, plan_of, indicators
):
    plan = plan_of(indicators.tallies(to_frame(history(spark, data_dirs["sf0.001"]))))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 1)
    assert "partial_count" in plan and "patient_recovered" not in plan


@pytest.mark.parametrize("name", ["deduplicated_risk_score", "review_sample"])
def test_report_rankings_apply_window_group_limit_before_shuffle(
    spark, data_dirs, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dirs["sf0.001"]))
    assert re.search(r"row_number\(\), \d+, Partial", plan)


def test_name_variant_shuffle_excludes_full_drug_name(
    spark, data_dirs, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        drug_names, "materialize", lambda df: plans.append(plan_of(df)) or df
    )
    QUERIES["drug_name_cleanup"](spark, data_dirs["sf0.001"])
    (shuffle_cols,) = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: hashpartitioning\(cut", plans[0]
    )
    assert "clean_name" not in shuffle_cols


def test_small_collections_are_saved_as_one_file_each(spark, data_dirs, store):
    publish_indicators(history(spark, data_dirs["sf0.001"]), store)
    assert {len(store.load(name).inputFiles()) for name in store.names()} == {1}


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    df = spark.range(100).selectExpr("id", "id % 10 AS key")

    def is_broadcast(text_length: int) -> bool:
        lookup_df = spark.range(10).selectExpr(
            "id AS key", f"repeat('x', {text_length}) AS text"
        )
        return "Broadcast" in plan_of(
            skew.lookup_join(df, lookup_df, ["key"], spread_by="id")
        )

    with overridden(spark, LARGE_SCALE_CONF):
        assert (is_broadcast(10), is_broadcast(1000)) == (True, False)


def test_large_lookup_join_distributes_hot_key_across_partitions(
    spark, nothing_is_small
):
    skewed_df = spark.range(40_000).selectExpr("id", "if(id % 10 > 0, -1, id) AS key")
    lookup_df = spark.range(-1, 40_000).selectExpr("id AS key", "id * 2 AS answer")
    joined_df = skew.lookup_join(skewed_df, lookup_df, ["key"], spread_by="id")
    sizes = joined_df.groupBy(spark_partition_id()).agg(count("answer"))
    sizes = [size for _, size in to_tuples(sizes)]
    assert sum(sizes) == 40_000 and max(sizes) < 0.3 * 40_000


@pytest.mark.parametrize(
    "name",
    [
        "chunk_dataset",
        "csv_quarantine",
        "duplicate_case_clusters",
        "feed_reconciliation",
        "normalized_risk_ranking",
        "report_upsert",
        "signal_first_detection",
        "similar_drugs",
        "stratified_odds_ratios",
        "subgroup_signals",
        "unmasked_signals",
    ],
)
def test_query_matches_reference_sql_without_broadcasts(
    spark, data_dirs, nothing_is_small, name
):
    expected = run_sql(sql_statements()[name], data_dirs["odd"])
    assert_rows(QUERIES[name](spark, data_dirs["odd"]), to_tuples(expected))
