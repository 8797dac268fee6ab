"""Column groups, table schemas and file header mappings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rollbook.errors import InvalidInput

NAME = ("first_name", "last_name")
PERSON_KEY = (*NAME, "email")
IDENTITY_KEY = (*PERSON_KEY, "label")
MAILBOX_KEY = ("email_local",)

# Columns filled in by reviewers.
LOOKUP_COLUMNS = ("grad_year", "notes", "in_backend", "has_duplicate", "has_licenses")
# Columns populated by intake.
INTAKE_COLUMNS = ("batch_id", "warnings", "processed", "email_local")
# Columns populated by assessment.
ASSESS_COLUMNS = ("followup_due", "email_text", "actions")
# Columns that a spreadsheet parses as dates and saves in its own format.
DATE_COLUMNS = ("processed", "followup_due", "registered_at")
# Sign-up ingestion metadata. These columns are not written to the ledger.
DELIVERY_COLUMNS = ("signup_id", "file_name", "received_at")

# Columns of a manually maintained ledger worksheet.
SHEET_COLUMNS = (
    "number",
    *IDENTITY_KEY,
    *INTAKE_COLUMNS,
    *LOOKUP_COLUMNS,
    *ASSESS_COLUMNS,
)
# Required ledger columns. Extra columns are passed through unchanged.
LEDGER_COLUMNS = ("row_id", *SHEET_COLUMNS)

# Required headers of a daily sign-up file, mapped to column names.
FEED_HEADERS = {
    "FIRST NAME": "first_name",
    "LAST NAME": "last_name",
    "COMPANY EMAIL": "email",
    "LABEL": "label",
}

# Headers of a manually maintained ledger worksheet, mapped to column names.
WORKSHEET_HEADERS = {
    "Number": "number",
    **FEED_HEADERS,
    "New_Record": "batch_id",
    "New_Warning": "warnings",
    "Processed": "processed",
    "Email_local-part": "email_local",
    "Graduation Year": "grad_year",
    "Notes": "notes",
    "Appears in backend": "in_backend",
    "Has duplicate in backend": "has_duplicate",
    "Has Licenses in backend": "has_licenses",
    "Followup_DueDate": "followup_due",
    "Email_Text": "email_text",
    "Take_Action": "actions",
}

# Columns not listed here default to StringType.
_COLUMN_TYPES = {
    "row_id": LongType(),
    "number": LongType(),
    "signup_id": LongType(),
    "lookup_id": LongType(),
    "edit_id": LongType(),
    "processed": DateType(),
    "received_at": TimestampNTZType(),
    "registered_at": TimestampNTZType(),
    "edited_at": TimestampNTZType(),
    "removed": BooleanType(),
}


def _build_schema(*names: str) -> StructType:
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in names]
    )


LEDGER_SCHEMA = _build_schema(*LEDGER_COLUMNS)
SIGNUPS_SCHEMA = _build_schema(
    *DELIVERY_COLUMNS, *IDENTITY_KEY, "department", "registered_at"
)
LOOKUPS_SCHEMA = _build_schema("lookup_id", *PERSON_KEY, "removed", *LOOKUP_COLUMNS)
REVIEW_EDITS_SCHEMA = _build_schema(
    "edit_id", "row_id", "edited_at", "reviewer", "removed", *LOOKUP_COLUMNS
)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise `InvalidInput` if `df` lacks any of `columns`, using `table_name` in the message."""
    present = set(df.columns)
    if missing := [name for name in dict.fromkeys(columns) if name not in present]:
        raise InvalidInput(
            f"required columns are missing from {table_name}: {', '.join(missing)}"
        )
