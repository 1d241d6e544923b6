"""Check that a Sieve filter never drops rows, even when saturated."""

import pytest

from medsift.operators import sieve
from medsift.operators.sieve import Sieve
from tests.support import assert_rows, to_tuples


@pytest.mark.parametrize("words, most_caught", [(1, 2000), (sieve.SIEVE_WORDS, 210)])
def test_filter_flags_all_duplicate_keys_and_splits_rows_losslessly(
    spark, monkeypatch, words, most_caught
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    df = spark.range(2000).selectExpr("id", "nullif(string(id % 1900), '0') AS key")
    key_filter = Sieve.of_repeated(df, "key")
    candidate_df = key_filter.caught(df, "key")
    unique_df = key_filter.passed(df, "key")
    assert (
        unique_df.filter("id % 1900 < 100").isEmpty()
        and candidate_df.count() <= most_caught
    )
    assert_rows(candidate_df.union(unique_df), to_tuples(df))
