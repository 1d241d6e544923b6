"""Rule-based detection of duplicate reports that describe the same case under different ids.

Two rows match if they agree on all ``CASE_FIELDS`` and were received at most ``MAX_DAYS_APART``
days apart.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    least,
    struct,
    unix_date,
)

from medsift.functions.reports import all_not_null, parse_date
from medsift.operators.components import connected_components
from medsift.operators.sieve import Sieve
from medsift.operators.skew import lookup_join
from medsift.session import task_slots
from medsift.workspace import materialize

CASE_FIELDS = (
    "suspect_drug",
    "primary_reaction",
    "patient_sex",
    "country",
    "patient_age_years",
    "patient_weight_kg",
)
MAX_DAYS_APART = 7

TILE_SIZE = 500


def find_duplicate_pairs(reports: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return each pair of ids with matching rows, and the minimum gap in days between those rows.

    Matching runs at day level, where each day pairs with at most eight days. Ids are joined in
    last, so non-matching pairs are never generated. Skewed days are split into tiles of about
    ``tile_size`` ids, and each pair of tiles is a separate join key.
    """
    case_days = materialize(_get_distinct_case_days(reports))
    num_tiles = ceil(count("*") / tile_size)
    match_window = (
        Window.partitionBy(*CASE_FIELDS).orderBy("day").rangeBetween(0, MAX_DAYS_APART)
    )
    day_pairs = materialize(
        case_days.groupBy(*CASE_FIELDS, "day")
        .agg(count("*").alias("num_ids"), num_tiles.alias("tiles"))
        .withColumn("first", struct("day", "tiles"))
        .withColumn("partners", collect_list("first").over(match_window))
        .withColumn("second", explode("partners"))
        .filter("second.day > first.day OR num_ids > 1")
        .select(*CASE_FIELDS, "first", "second")
    )
    tile_pairs = day_pairs.withColumn(
        "first_tile", expr("explode(sequence(0L, first.tiles - 1))")
    ).withColumn("second_tile", expr("explode(sequence(0L, second.tiles - 1))"))
    join_keys = tile_pairs.columns
    # A skewed day always pairs with itself. Assign its ids to tiles before any other join.
    skewed_days = day_pairs.filter("first = second AND first.tiles > 1").select(
        *CASE_FIELDS, "first.*"
    )
    tiled = lookup_join(
        case_days, skewed_days, [*CASE_FIELDS, "day"], spread_by="report_id"
    ).withColumn("tile", expr("pmod(xxhash64(report_id), ifnull(tiles, 1))"))

    def join_report_ids(side: str) -> DataFrame:
        return (
            tile_pairs.withColumns(
                {"day": col(f"{side}.day"), "tile": col(f"{side}_tile")}
            )
            .join(tiled, [*CASE_FIELDS, "day", "tile"])
            .select(*join_keys, col("report_id").alias(f"{side}_id"))
            # Fix the partition count, because the input is small but the join output can be large.
            .repartition(task_slots(reports.sparkSession), *join_keys)
        )

    return (
        join_report_ids("first")
        .join(join_report_ids("second"), join_keys)
        .filter(
            "if(first.day = second.day, first_id < second_id, first_id != second_id)"
        )
        .groupBy(
            least("first_id", "second_id").alias("report_id_a"),
            greatest("first_id", "second_id").alias("report_id_b"),
        )
        .agg(expr("min(second.day - first.day) AS days_apart"))
    )


def cluster_duplicates(reports: DataFrame) -> DataFrame:
    """Return each report id with the smallest id and the size of its duplicate cluster.

    Avoids enumerating pairs by sessionizing the days of each case key into runs with no gap above
    ``MAX_DAYS_APART``. All ids in a run are connected, so one edge from each id to the run's
    smallest id is enough to compute the connected components.
    """
    case_days = materialize(_get_distinct_case_days(reports))
    case_window = Window.partitionBy(*CASE_FIELDS).orderBy("day")
    run_window = Window.partitionBy(*CASE_FIELDS, "run")
    duplicate_days = (
        case_days.groupBy(*CASE_FIELDS, "day")
        .agg(F.min("report_id").alias("lowest"), F.max("report_id").alias("highest"))
        .withColumn("gap", col("day") - lag("day").over(case_window))
        .withColumn("run", count_if(col("gap") > MAX_DAYS_APART).over(case_window))
        .withColumn("anchor", F.min("lowest").over(run_window))
        .withColumn("last", F.max("highest").over(run_window))
        .filter("anchor != last")
        .select(*CASE_FIELDS, "day", "anchor")
    )
    edges = lookup_join(
        case_days, duplicate_days, [*CASE_FIELDS, "day"], spread_by="report_id"
    )
    clusters = connected_components(edges.select("report_id", "anchor").dropna())
    ids = reports.select("report_id").dropna().distinct()
    return ids.join(clusters, ids.report_id == clusters.node, "left").selectExpr(
        "report_id",
        "ifnull(smallest, report_id) AS cluster_id",
        "ifnull(size, 1) AS cluster_size",
    )


def _get_distinct_case_days(reports: DataFrame) -> DataFrame:
    """Return the distinct combinations of complete case fields, epoch ``day`` and report id.

    Rows with unique case fields cannot match anything, so a Bloom filter drops most of them.
    """
    complete = (
        reports.filter(all_not_null("report_id", *CASE_FIELDS))
        .filter("NOT isnan(patient_age_years) AND NOT isnan(patient_weight_kg)")
        .select(
            *CASE_FIELDS,
            unix_date(parse_date("receive_date")).alias("day"),
            "report_id",
        )
        .filter(all_not_null("day"))
    )
    return (
        Sieve.of_repeated(complete, *CASE_FIELDS)
        .caught(complete, *CASE_FIELDS)
        .distinct()
    )
