"""Analyses of all reactions listed in a report, not only the primary reaction."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sha2,
    sort_array,
)

from medsift.functions.reports import all_not_null, split_list, distinct_reactions
from medsift.operators.frame import to_frame
from medsift.operators.tallies import (
    MIN_REPORTS,
    PAIR,
    SCORE_TALLIES,
    tally_aggregates,
    measure_columns,
)
from medsift.workspace import materialize, materialize_with_metrics, release

MIN_COOCCURRENCES = 3
LONG_LIST_THRESHOLD = 24

MAX_SYNDROME_SIZE = 5
SYNDROME_SUPPORT_DIVISOR = 1000


def score_listed_reactions(reports: DataFrame) -> DataFrame:
    """Compute the signal score for each drug and every reaction listed in its reports."""
    is_primary = expr(
        "report_id IS NOT NULL AND trim(primary_reaction) = adverse_event"
    )
    return (
        to_frame(reports, "reactions", "primary_reaction")
        .withColumn("adverse_event", explode(distinct_reactions()))
        .groupBy(*PAIR)
        .agg(
            *tally_aggregates(*SCORE_TALLIES),
            count_if(is_primary).alias("num_as_primary"),
        )
        .select(
            *PAIR,
            "num_reports",
            "num_as_primary",
            *measure_columns("mean_severity", "signal_score"),
        )
    )


def summarize_outcomes(reports: DataFrame) -> DataFrame:
    """Count outcomes per reaction by zipping the two lists. Missing outcomes become 'Unknown'."""
    zipped = arrays_zip(
        split_list("reactions").alias("reaction"),
        coalesce(split_list("reaction_outcomes"), array()).alias("outcome"),
    )
    reaction_total = F.sum("num_mentions").over(Window.partitionBy("reaction"))
    return (
        reports.select(inline(zipped))
        .filter("reaction != ''")
        .groupBy(
            "reaction",
            expr("ifnull(nullif(outcome, ''), 'Unknown') AS reaction_outcome"),
        )
        .agg(count("*").alias("num_mentions"))
        .withColumn("outcome_share", col("num_mentions") / reaction_total)
    )


def compute_cooccurrence(
    reports: DataFrame, long_list: int = LONG_LIST_THRESHOLD
) -> DataFrame:
    """Compute lift for reaction pairs found in at least ``MIN_COOCCURRENCES`` reports of a drug.

    Pairs are generated within each report's list, which avoids a self-join. Lists with more than
    ``long_list`` terms are first pruned of terms too rare to qualify, then rebalanced by term to
    distribute pair generation across the cluster.
    """
    terms = sort_array(distinct_reactions()).alias("terms")
    term_lists, metrics = materialize_with_metrics(
        reports.filter(all_not_null("report_id", "suspect_drug", "reactions"))
        .groupBy(col("suspect_drug").alias("drug_name"), terms)
        .agg(count("*").alias("weight")),
        longest=F.max(F.size("terms")),
    )
    mentions = term_lists.withColumn("term", explode("terms"))
    frequent_terms = (
        mentions.groupBy("drug_name", "term")
        .agg(F.sum("weight").alias("num_term"))
        .filter(col("num_term") >= MIN_COOCCURRENCES)
    )
    drug_totals = (
        term_lists.filter("size(terms) > 0")
        .groupBy("drug_name")
        .agg(F.sum("weight").alias("n"))
    )

    term_suffixes = _with_later_terms(
        term_lists.filter(F.size("terms").between(2, long_list)), "drug_name"
    )
    if (metrics["longest"] or 0) > long_list:
        pruned = (
            term_lists.filter(F.size("terms") > long_list)
            .withColumn("list_id", sha2(array_join("terms", ";"), 256))
            .select("drug_name", "list_id", "weight", explode("terms").alias("term"))
            .join(frequent_terms, ["drug_name", "term"], "semi")
            .groupBy("drug_name", "list_id", "weight")
            .agg(sort_array(collect_list("term")).alias("terms"))
        )
        term_suffixes = term_suffixes.union(
            _with_later_terms(pruned, "drug_name").hint("rebalance", "term")
        )

    def get_term_counts(side: str) -> DataFrame:
        return frequent_terms.toDF("drug_name", f"reaction_{side}", f"num_{side}")

    return (
        term_suffixes.withColumnRenamed("term", "reaction_a")
        .withColumn("reaction_b", explode("terms"))
        .groupBy("drug_name", "reaction_a", "reaction_b")
        .agg(F.sum("weight").alias("num_both"))
        .filter(col("num_both") >= MIN_COOCCURRENCES)
        .join(
            get_term_counts("a").join(drug_totals, "drug_name"),
            ["drug_name", "reaction_a"],
        )
        .join(get_term_counts("b"), ["drug_name", "reaction_b"])
        .selectExpr(
            "drug_name",
            "reaction_a",
            "reaction_b",
            "num_both",
            "num_a",
            "num_b",
            "double(num_both) * n / (double(num_a) * num_b) AS lift",
        )
    )


def find_syndromes(reports: DataFrame, max_size: int = MAX_SYNDROME_SIZE) -> DataFrame:
    """Mine frequent itemsets of two to ``max_size`` reactions across cases.

    Itemsets grow by one term per iteration. For each frequent itemset in a case, only the later
    terms that extend it to another frequent itemset are kept, and identical baskets are merged
    into one weighted row. Infrequent itemsets are therefore never expanded.
    """
    case_terms = materialize(
        reports.filter(all_not_null("report_id"))
        .select("report_id", explode(distinct_reactions()).alias("term"))
        .distinct()
    )
    num_cases = case_terms.select("report_id").distinct().count()
    is_frequent = expr(
        f"num_cases > {MIN_REPORTS} AND num_cases * {SYNDROME_SUPPORT_DIVISOR} >= {num_cases}"
    )
    frequent_terms = materialize(
        case_terms.groupBy("term")
        .agg(count("*").alias("num_cases"))
        .filter(is_frequent)
    )
    # The support threshold bounds the number of frequent terms, and therefore the basket size.
    baskets = (
        case_terms.join(frequent_terms, "term", "semi")
        .groupBy("report_id")
        .agg(sort_array(collect_list("term")).alias("terms"))
        .selectExpr("string(NULL) AS stem", "terms", "1L AS weight")
    )
    results = []
    to_release = [case_terms, frequent_terms]
    for size in range(2, max_size + 1):
        grouped = baskets.filter("size(terms) > 1").groupBy("stem", "terms")
        weighted_baskets = materialize(grouped.agg(F.sum("weight").alias("weight")))
        release(*to_release)
        candidates = _extend_itemsets(weighted_baskets)
        to_release = [weighted_baskets]
        itemsets = candidates.groupBy("stem", "term").agg(
            F.sum("weight").alias("num_cases")
        )
        itemsets, metrics = materialize_with_metrics(
            itemsets.filter(is_frequent), count=count("*")
        )
        results.append(
            itemsets.select(
                concat_ws("; ", "stem", "term").alias("reaction_set"),
                lit(size).alias("set_size"),
                "num_cases",
                (col("num_cases") / num_cases).alias("support"),
            )
        )
        # Apriori property: a frequent itemset of the next size needs size + 1 frequent subsets here.
        if metrics["count"] <= size:
            break
        baskets = (
            candidates.join(itemsets, ["stem", "term"], "semi")
            .groupBy("stem", "basket", "weight")
            .agg(sort_array(collect_list("term")).alias("terms"))
        )
    release(*to_release)
    return reduce(DataFrame.union, results)


def _with_later_terms(term_lists: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode sorted, weighted lists into each non-final ``term`` and the ``terms`` after it."""
    return (
        term_lists.selectExpr(
            *keep_cols, "weight", "terms", "posexplode(terms) AS (position, term)"
        )
        .filter("position + 1 < size(terms)")
        .selectExpr(
            *keep_cols,
            "weight",
            "term",
            "slice(terms, position + 2, size(terms)) AS terms",
        )
    )


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Append each basket term to the prefix (``stem``) and emit a candidate per later ``term``."""
    keyed_baskets = baskets.withColumn("basket", sha2(array_join("terms", ";"), 256))
    return _with_later_terms(keyed_baskets, "stem", "basket").selectExpr(
        "concat_ws('; ', stem, term) AS stem",
        "basket",
        "weight",
        "explode(terms) AS term",
    )
