"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c ",
    "a",
    "I'm sure they'll've gone; it's 'r' 're 'ver 'll ''s don't!!'s",
    "two  spaces   three\n\n  indented \n",
    "ÉTÉ à İstanbul ΟΔΟΣ straße ǅ ẞ",
    "e\N{COMBINING ACUTE ACCENT}le\N{COMBINING GRAVE ACCENT}ve \N{ANGSTROM SIGN}",
    "a\xa0 b\N{EM SPACE} c\x85 d\N{IDEOGRAPHIC SPACE}  e\x1c f\x00 g",
    "日本語のテキスト、空白なし。👩‍👩‍👧 🙂🙂 ٣٤٥ ½ Ⅷ",
    "a  <|endoftext|> b<|startoftext|><|endoftext|>\n <|ENDOFTEXT|> <|endoftext",
    "12345678901234567890 3.14 1,000",
]


def words(count: int, seed: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words from a synthetic vocabulary."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_strings(count: int, seed: int, fragments, longest: int = 40) -> list[str]:
    """Generate strings by concatenating randomly sampled fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(longest))) for _ in range(count)
    ]


def with_edge_case_rows(texts: list) -> list[tuple]:
    """Assign sequential IDs, then append a duplicate row, a duplicate ID and rows with null IDs."""
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (0, "a second text under the first id"),
        (None, texts[-1]),
        (None, None),
    ]


def make_dataframe(
    spark, rows: list[tuple], *extra_columns: str, columns=("doc_id", "text")
):
    """Create a three-partition DataFrame, with extra columns for testing name collisions."""
    column_values = list(zip(*rows)) or [()] * len(columns)
    types = [pa.int64()] + [pa.string()] * (len(columns) - 1)
    table = pa.table(
        [pa.array(*args) for args in zip(column_values, types)], list(columns)
    )
    extra_exprs = (f"'unrelated' AS `{name}`" for name in extra_columns)
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_exprs)


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison. Lists become tuples."""

    def to_hashable(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(
        map(to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def tokenizer_path(filename: str) -> str:
    """Return the path of a public vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
