"""Synthetic test tables containing valid edge-case values that are easy to mishandle."""

import csv
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from medsift.schema import REPORT_COLUMNS, REPORT_TYPES
from tests.support import HEADER, TABLE_SCHEMAS, csv_record, table

NAN, INFINITY = float("nan"), float("inf")

# U+FF21 sorts before U+1D400 by code point, but after it in UTF-16.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "None",
    'say "hi", ok',
    "two\nlines",
    "tail\\",
    "#1",
    "\uff21",
]
EDGE_CASE_TEXTS += ["\U0001d400", "\u00e9", "e\u0301", '"', ",", "\ta", "a\u00a0"]
DRUGS = [
    "ALFA",
    "alfa",
    " ALFA",
    "ALFAS",
    "ALF",
    "ALF\U0001d400",
    "AL  FA",
    "AL FA",
    "BETA",
]
DRUGS += ["BETO", "GAMMA", "DELTA", "OMEGA", "SIGMA"]
EVENTS = ["ache", "rash", "rash, recurrent", "Rash", "cough", "fever", "chill"]
EVENTS += ["\uff21", "\U0001d400"]
EDGE_CASE_DATES = [None, "", "n/a", "20200105", "2020-01", "2020-02-30", "2020-1-5"]
EDGE_CASE_DATES += [
    "2020-01-05 00:00:00",
    " 2020-01-05",
    "2020-01-05\n",
    "0000-01-01",
    "2020-02-29",
]
EDGE_CASE_DATES += ["\u0662\u0660\u0662\u0660-01-05"]
EDGE_CASE_AGES = [None, NAN, -0.0, 0.0, -1.0, 120.0]
OUTCOMES = ["Fatal", "Unknown", ""]
CAST_EDGE_CASES = [
    "3.0",
    " 7",
    "+7",
    "-0",
    "007",
    "2147483647",
    "2147483648",
    "None",
    "Yes",
    "1",
]
CAST_EDGE_CASES += [
    "TRUE",
    "true ",
    "t",
    "72,5",
    " 2.5 ",
    "1e3",
    ".5",
    "5.",
    "NaN",
    "nan",
    " NaN",
]
CAST_EDGE_CASES += ["Inf", "1.5f", "0x10", "\u0667", "7\n", "1_0"]


def write_odd_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    history = _with_duplicates(
        rng, [_random_report(rng, report_id) for report_id in range(1400)]
    )
    _write_tables(
        output_dir,
        history,
        _feed(rng, history),
        _random_export_records(rng),
        _random_other_drugs(rng),
    )


def write_empty_tables(output_dir: Path) -> None:
    _write_tables(output_dir, [], [], [], [])


def write_blank_tables(output_dir: Path) -> None:
    """Write tables with every nullable field set to null and a header-only CSV export."""
    arrival = {"arrival_id": 1, "chunk_id": 1, "arrived_at": datetime(2026, 1, 1)}
    header = {"record_id": 1, "file_name": "a.csv", "record_text": HEADER}
    _write_tables(output_dir, [{}] * 12, [arrival], [header], [{"entry_id": 1}])


def _write_tables(output_dir: Path, *tables: list[dict]) -> None:
    for name, rows in zip(TABLE_SCHEMAS, tables):
        pq.write_table(table(name, rows), output_dir / f"{name}.parquet")


def _random_report(rng: random.Random, report_id: int) -> dict:
    def maybe_replace(value: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    values_by_type = {
        "string": EDGE_CASE_TEXTS,
        "int": [None, 0, 1, 2, 3, 2020],
        "boolean": [None, True, False, False],
    }
    row = {
        name: rng.choice(values_by_type.get(dtype, [None]))
        for name, dtype in REPORT_TYPES.items()
    }
    drug = "ALFA" if rng.random() < 0.33 else rng.choice(DRUGS)
    terms = rng.choices(EVENTS, k=rng.choice([1, 1, 2, 3, 7]))
    if rng.random() < 0.4:
        terms[0] = EVENTS[DRUGS.index(drug) % len(EVENTS)]
    if rng.random() < 0.004:
        terms += [f"term {index}" for index in range(40)]
    in_burst = rng.random() < 0.1
    day_offset = rng.randrange(610, 630) if in_burst else rng.randrange(900)
    receive_date = date(2020, 1, 1) + timedelta(day_offset)
    return row | {
        "report_id": maybe_replace(
            str(report_id), [None, None, "", "7", "7", "007", "A-1", "\U0001d400"]
        ),
        "receive_date": maybe_replace(receive_date.isoformat(), EDGE_CASE_DATES),
        "serious": maybe_replace(rng.choice(["Yes", "No"]), [None, "yes", "Yes ", ""]),
        "suspect_drug": maybe_replace(drug, EDGE_CASE_TEXTS),
        "primary_reaction": maybe_replace(
            terms[0], EDGE_CASE_TEXTS + [f" {terms[0]} "]
        ),
        "reactions": maybe_replace(
            rng.choice(["; ", ";", " ;; "]).join(terms), EDGE_CASE_TEXTS + [" ; "]
        ),
        "reaction_outcomes": maybe_replace(
            "; ".join(rng.choices(OUTCOMES, k=2)), [None]
        ),
        "manufacturer": maybe_replace(
            rng.choice(["North", "South", "West"]), EDGE_CASE_TEXTS
        ),
        "age_group": maybe_replace(rng.choice(["Adult", "Child"]), EDGE_CASE_TEXTS),
        "patient_sex": maybe_replace(rng.choice(["Female", "Male"]), [None, "Unknown"]),
        "country": maybe_replace("XA", [None, "XB", ""]),
        "patient_age_years": maybe_replace(rng.choice([30.0, 70.0]), EDGE_CASE_AGES),
        "patient_weight_kg": maybe_replace(
            rng.choice([60.0, 80.5]), [None, NAN, INFINITY, 0.0, 400.0]
        ),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    updates = {"is_fatal": True, "manufacturer": "East"}
    follow_ups = [row | updates for row in rng.sample(rows, 60)]
    return rows + rng.choices(rows, k=60) + follow_ups


def _feed(rng: random.Random, history: list[dict]) -> list[dict]:
    """Build feed rows whose chunk IDs, arrival IDs and arrival times are ordered independently."""
    new_reports = [_random_report(rng, report_id) for report_id in range(1350, 1750)]
    rows = _with_duplicates(rng, new_reports + rng.sample(history, 60))
    rng.shuffle(rows)
    chunks = [rows[:250], rows[250:500], rows[500:-1], rows[-1:]]
    chunks += [chunks[2][::-1], chunks[2] + chunks[2][:1], chunks[3]]
    chunk_ids = [5, -3, 2**40, 9, 2**40 + 1, 70_000, 0]
    arrival_ids = iter(rng.sample(range(-1000, 10**12), 1000))
    feed = []
    for chunk_id, chunk in zip(chunk_ids, chunks):
        midnight = datetime(2021, 9, rng.randint(1, 30))
        arrived_at = midnight - timedelta(microseconds=rng.randint(0, 1))
        arrival = {"chunk_id": chunk_id, "arrived_at": arrived_at}
        feed += [row | arrival | {"arrival_id": next(arrival_ids)} for row in chunk]
    return feed


def _random_other_drugs(rng: random.Random) -> list[dict]:
    report_ids = [*map(str, range(1800)), None, "", "007"]
    sampled_pairs = zip(
        rng.choices(report_ids, k=2500),
        rng.choices(DRUGS * 3 + EDGE_CASE_TEXTS, k=2500),
    )
    return [
        {"entry_id": entry_id, "report_id": report_id, "drug_name": drug}
        for entry_id, (report_id, drug) in enumerate(sampled_pairs)
    ]


def _random_export_records(rng: random.Random) -> list[dict]:
    def make_record(report_id: int) -> str:
        row = _random_report(rng, report_id)
        fields = [
            (
                rng.choice(CAST_EDGE_CASES)
                if dtype != "string" and rng.random() < 0.08
                else row[name]
            )
            for name, dtype in REPORT_TYPES.items()
        ]
        num_fields = rng.choice([1, 29, 31, 33] + [30] * 30)
        return csv_record(
            (fields * 2)[:num_fields], rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )

    swapped_columns = [*REPORT_COLUMNS[:2], "month", "year", *REPORT_COLUMNS[4:]]
    headers = {
        "plain.csv": HEADER,
        "marked.csv": "\ufeff" + csv_record(REPORT_COLUMNS, csv.QUOTE_ALL),
        "_upper case+50%.csv": HEADER.upper(),
        "../swapped.csv": ",".join(swapped_columns),
        "a[1]/short.csv": ",".join(REPORT_COLUMNS[:-1]),
        "long.csv": HEADER + ',"two\nlines"',
        "untitled.csv": "",
        "unclosed.csv": 'report_id,"receive_date',
    }
    file_records = [("header_only.csv", HEADER)]
    for name, header in headers.items():
        records = [make_record(report_id) for report_id in range(70)] + [
            "",
            "  ",
            '""',
            '"  "',
            ",",
            HEADER,
        ]
        file_records += [
            (name, text) for text in [header, *rng.sample(records * 2, 90)]
        ]
    rows = [
        {"record_id": (position - 40) * 2**35, "file_name": name, "record_text": text}
        for position, (name, text) in enumerate(file_records)
    ]
    return rng.sample(rows, len(rows))
