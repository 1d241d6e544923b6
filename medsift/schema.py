"""Schemas for reports and related tables."""

# The columns of a report export with their types, in file order. CSV is read by position.
REPORT_TYPES = {
    "report_id": "string",
    "receive_date": "string",
    "year": "int",
    "month": "int",
    "quarter": "string",
    "serious": "string",
    "serious_flags": "string",
    "is_fatal": "boolean",
    "is_hospitalized": "boolean",
    "is_life_threat": "boolean",
    "is_disabling": "boolean",
    "reactions": "string",
    "primary_reaction": "string",
    "reaction_outcomes": "string",
    "patient_recovered": "boolean",
    "num_reactions": "int",
    "suspect_drug": "string",
    "brand_name": "string",
    "drug_route": "string",
    "drug_indication": "string",
    "manufacturer": "string",
    "pharm_class": "string",
    "num_drugs": "int",
    "drug_count_category": "string",
    "patient_age_years": "double",
    "age_group": "string",
    "patient_sex": "string",
    "patient_weight_kg": "double",
    "country": "string",
    "report_age_days": "int",
}
REPORT_COLUMNS = tuple(REPORT_TYPES)
REPORT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in REPORT_TYPES.items())

# Feed reports also carry arrival metadata: sequence number, chunk id and timestamp.
ARRIVAL_COLUMNS = ("arrival_id", "chunk_id", "arrived_at")
FEED_SCHEMA = (
    f"arrival_id bigint, chunk_id bigint, arrived_at timestamp_ntz, {REPORT_SCHEMA}"
)

# Unparsed CSV, one row per record. record_id orders a file's records; the lowest is its header.
RECORD_SCHEMA = "record_id bigint, file_name string, record_text string"

# One row per drug that a case lists besides its suspect drug.
OTHER_DRUG_SCHEMA = "entry_id bigint, report_id string, drug_name string"
