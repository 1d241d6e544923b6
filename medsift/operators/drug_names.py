"""Normalize drug names and resolve spelling variants."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    sequence,
    translate,
    trim,
)

from medsift.functions.fingerprints import fingerprint
from medsift.workspace import materialize

# A name is treated as a typo only if the correction is at least this many times as frequent.
MIN_FREQUENCY_RATIO = 5


def clean_name(name: str | Column) -> Column:
    """Trim and collapse spaces and uppercase ASCII letters, leaving other characters unchanged."""
    single_spaced = regexp_replace(trim(name), " {2,}", " ")
    return translate(single_spaced, ascii_lowercase, ascii_uppercase)


def resolve_canonical_names(frame: DataFrame) -> DataFrame:
    """Map each spelling to the most frequent name one edit away that meets ``MIN_FREQUENCY_RATIO``.

    Each name gets a blocking key (``cut``) for every prefix/suffix split that omits zero or one
    character. Two names share a key if and only if they are one edit apart, so a maximum per key
    finds the best match without pairwise comparison. A block holds at most one name per possible
    omitted character.
    """
    spellings = (
        frame.filter("drug_name IS NOT NULL")
        .groupBy("drug_name")
        .agg(count("*").alias("num_rows"))
        .withColumn("clean_name", clean_name("drug_name"))
    )
    name_counts = (
        spellings.groupBy("clean_name")
        .agg(F.sum("num_rows").alias("weight"))
        .withColumn("name", fingerprint(["clean_name"]))
    )
    block_window = Window.partitionBy("cut")
    # Each name explodes to about two keys per character, so shuffle fingerprints instead of strings.
    blocking_keys = materialize(
        name_counts.withColumn("at", explode(sequence(lit(0), length("clean_name"))))
        .withColumn("left_out", explode(array(lit(0), lit(1))))
        .filter("at + left_out <= length(clean_name)")
        .withColumn("head", expr("left(clean_name, at)"))
        .withColumn("tail", expr("substring(clean_name, at + left_out + 1)"))
        .select("name", "weight", fingerprint(["head", "tail"]).alias("cut"))
        .withColumns(
            {
                "most": F.max("weight").over(block_window),
                "least": F.min("weight").over(block_window),
            }
        )
        .filter(f"most >= {MIN_FREQUENCY_RATIO} * least")
    )
    most_frequent = blocking_keys.filter("weight = most").select("cut", "name")
    corrections = (
        blocking_keys.filter(f"most >= {MIN_FREQUENCY_RATIO} * weight")
        .selectExpr("cut", "name AS variant")
        .join(most_frequent, "cut")
        .select("variant", "name")
        .distinct()
        .join(name_counts, "name")
        .groupBy("variant")
        .agg(
            expr(
                "min(struct(-weight AS order, clean_name)).clean_name AS preferred_name"
            )
        )
    )
    is_variant = fingerprint(["clean_name"]) == col("variant")
    return spellings.join(corrections, is_variant, "left").selectExpr(
        *spellings.columns, "ifnull(preferred_name, clean_name) AS preferred_name"
    )
