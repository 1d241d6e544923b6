"""A Bloom filter that isolates the few rows that need a shuffle, so the rest can skip it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

SIEVE_WORDS = 1 << 20


class Sieve:
    """A Bloom filter of keys, broadcast as a table of at most ``SIEVE_WORDS`` 64-bit masks.

    There are no false negatives. The false positive rate is under 1% at three million keys and
    rises beyond that, so downstream logic must tolerate false positives. Keys are compared by
    hash, so key columns must have the same types when building and probing the filter.
    """

    def __init__(self, hashes: DataFrame):
        self._hashes = hashes.toDF("sieve_hash")

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> "Sieve":
        """Build a filter from all keys in ``rows``."""
        return cls(rows.select(xxhash64(*keys)))

    @classmethod
    def of_repeated(cls, rows: DataFrame, *keys: str) -> "Sieve":
        """Build a filter from the duplicate keys in ``rows``. Only hashes are shuffled."""
        return cls(
            rows.groupBy(xxhash64(*keys)).count().filter("count > 1").drop("count")
        )

    def __or__(self, other: "Sieve") -> "Sieve":
        return Sieve(self._hashes.union(other._hashes))

    def caught(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sifted(rows, keys, "=")

    def passed(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sifted(rows, keys, "!=")

    def _sifted(
        self, rows: DataFrame, keys: tuple[str, ...], operator: str
    ) -> DataFrame:
        word_index = pmod("sieve_hash", lit(SIEVE_WORDS))
        key_bits = " | ".join(
            f"(1L << int((sieve_hash >> {shift}) & 63))" for shift in (40, 46, 52)
        )
        masks = self._hashes.groupBy(word_index.alias("sieve_word")).agg(
            expr(f"bit_or({key_bits}) AS sieve_mask")
        )
        return (
            rows.withColumn("sieve_hash", xxhash64(*keys))
            .withColumn("sieve_word", word_index)
            .join(broadcast(masks), "sieve_word", "left")
            .filter(f"(({key_bits}) & ~ifnull(sieve_mask, 0)) {operator} 0")
            .select(*rows.columns)
        )
