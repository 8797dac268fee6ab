"""Row-by-row Python reference implementations of the daily queries that are hard to write in SQL."""

import csv
import io
import re
from collections import Counter
from datetime import date, timedelta

from rollbook.schema import FEED_HEADERS, IDENTITY_KEY, LOOKUP_COLUMNS, NAME, PERSON_KEY
from tests.support import SCHEMAS, load

ALUMNI = re.compile(r"[A-Za-z]+\.[A-Za-z]+\.w[A-Za-z][0-9]{2}@[A-Za-z]*\.*example\.edu")


def get_blank_defaults(table: str) -> dict:
    return {
        field.name: "" if field.type == "string" else None for field in SCHEMAS[table]
    }


def load_filled(data_dir: str, table: str) -> list[dict]:
    defaults = get_blank_defaults(table)
    return [
        {
            name: defaults[name] if value is None else value
            for name, value in row.items()
        }
        for row in load(data_dir, table)
    ]


def key(row: dict, columns: tuple[str, ...]) -> tuple:
    return tuple(row[name] for name in columns)


def parse_file_tag(file_name: str) -> str:
    return file_name.partition("_")[2].rpartition(".")[0]


def mailbox(email: str) -> str:
    return email[: max(email.find("@", 1), 0)]


def admitted(signups: list[dict], ledger: list[dict]) -> list[dict]:
    sorted_signups = sorted(signups, key=lambda row: row["signup_id"])
    latest = {
        key(row, IDENTITY_KEY): row
        for row in sorted_signups
        if parse_file_tag(row["file_name"])
    }
    existing_keys = {key(row, IDENTITY_KEY) for row in ledger}
    return [row for identity, row in latest.items() if identity not in existing_keys]


def intake(signups: list[dict], ledger: list[dict], run_date: date) -> list[dict]:
    defaults = get_blank_defaults("ledger")
    rows = [defaults | row for row in admitted(signups, ledger)]
    rows.sort(
        key=lambda row: key(row, ("last_name", "first_name", "email", "signup_id"))
    )
    first_id = max((row["row_id"] for row in ledger), default=0) + 1
    for row_id, row in enumerate(rows, first_id):
        row.update(
            row_id=row_id, processed=run_date, batch_id=parse_file_tag(row["file_name"])
        )
        row["email_local"] = mailbox(row["email"])
        row["warnings"] = "ALUMNI_EMAIL; " if ALUMNI.fullmatch(row["email"]) else ""
    for kind, columns in (("NAME", NAME), ("EMAIL", ("email_local",))):
        counts = Counter(key(r, columns) for r in rows)
        known = {key(r, columns) for r in ledger}
        for row in rows:
            value = key(row, columns)
            for prefix, applies in (
                ("REPEATED", counts[value] > 1),
                ("KNOWN", value in known),
            ):
                if applies and value != ("",):
                    row[
                        "warnings"
                    ] += f"{prefix}_{kind}({' '.join(value)}, {row['batch_id']}); "
    return ledger + rows


def review(ledger: list[dict], lookups: list[dict]) -> list[dict]:
    latest = {
        key(row, PERSON_KEY): row
        for row in sorted(lookups, key=lambda row: row["lookup_id"])
    }
    updated_ledger = []
    for row in ledger:
        lookup = latest.get(key(row, PERSON_KEY)) if row["batch_id"] else None
        if not lookup:
            updated_ledger.append(row)
        elif not lookup["removed"]:
            updated_ledger.append(
                row | {column: lookup[column] for column in LOOKUP_COLUMNS}
            )
    return updated_ledger


def assess_row(row: dict, run_date: date) -> dict:
    row, codes = dict(row), []
    if (due_date := _parse_date(row["followup_due"])) and due_date <= run_date:
        codes.append("SEND_FOLLOWUP")
        row.update(followup_due="", email_text="REMINDER")
    if row["batch_id"] and not row["followup_due"]:
        if label := next(
            (match for match in _get_matching_labels(row) if match != row["label"]),
            None,
        ):
            codes.append("CHANGE_TO_" + label.split("/")[0].upper())
            row["label"] = label
        if row["label"] == "Alumni":
            codes += ["UNASSIGN_LICENSES"] * (row["has_licenses"] == "Yes")
        elif row["has_duplicate"] == "Yes":
            codes += ["PICK_ACCOUNT"] + ["ASSIGN_IF_KEPT"] * (
                row["has_licenses"] == "No"
            )
            row["followup_due"] = str(run_date + timedelta(7))
            row["email_text"] = f"WHICH_ACCOUNT({row['email']})"
        elif row["has_duplicate"] == row["in_backend"] == "No":
            codes.append("CREATE_ACCOUNT")
            row["email_text"] = "READY"
        elif row["has_duplicate"] == row["has_licenses"] == "No":
            codes.append("ASSIGN_LICENSES")
    return row | {
        "batch_id": "",
        "actions": row["actions"] + "".join(f"{c}; " for c in codes),
    }


def assess(ledger: list[dict], run_date: date) -> list[dict]:
    rows = [assess_row(row, run_date) for row in ledger]
    sort_columns = ("actions", "last_name", "first_name", "email", "row_id")
    unnumbered = [row for row in rows if row["number"] is None]
    unnumbered.sort(
        key=lambda row: (
            row["processed"] is None,
            row["processed"],
            key(row, sort_columns),
        )
    )
    max_number = max(
        (row["number"] for row in rows if row["number"] is not None), default=0
    )
    for number, row in enumerate(unnumbered, max_number + 1):
        row["number"] = number
    return rows


def group_by_day(signups: list[dict]) -> list[tuple[date, list[dict]]]:
    days = sorted({row["received_at"].date() for row in signups})
    return [
        (day, [row for row in signups if row["received_at"].date() == day])
        for day in days
    ]


def parse_csv_records(text: str | None) -> list[list[str]]:
    lines = io.StringIO((text or "").removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [fields for fields in csv.reader(lines) if fields]


def feed_files(data_dir: str, arrival_times: dict | None = None) -> list[dict]:
    """Return each archived file with its `header`, `rows`, `missing_columns` and `status`.

    If `arrival_times` is given, return only the files it lists, ordered by arrival time.
    """
    files, seen_paths = (
        sorted(load(data_dir, "feed_files"), key=lambda file: file["file_id"]),
        set(),
    )
    if arrival_times is not None:
        files = [file for file in files if file["file_id"] in arrival_times]
        files.sort(key=lambda file: arrival_times[file["file_id"]])
    for file in files:
        header, *rows = parse_csv_records(file["csv_text"]) or [None]
        missing = [name for name in FEED_HEADERS if name not in (header or [])]
        name = file["file_path"].rpartition("/")[2]
        error_checks = {
            "repeat": file["file_path"] in seen_paths,
            "untagged": not parse_file_tag(name),
            "empty": header is None,
            "missing_columns": missing,
        }
        status = next(
            (error for error, applies in error_checks.items() if applies), "ok"
        )
        file.update(header=header, rows=rows, missing_columns=missing)
        file.update(status=status, file_name=name)
        seen_paths.add(file["file_path"])
    return files


def load_feed_records(data_dir: str, arrival_times: dict | None = None) -> list[dict]:
    records = []
    for file in (
        file for file in feed_files(data_dir, arrival_times) if file["status"] == "ok"
    ):
        for record_no, fields in enumerate(file["rows"], 1):
            if len(fields) <= len(file["header"]):
                cells = dict(zip(file["header"], fields))
                identity = {
                    column: cells.pop(name, "") for name, column in FEED_HEADERS.items()
                }
                source = {"file_id": file["file_id"], "file_name": file["file_name"]}
                records.append(
                    {**source, "record_no": record_no, **identity, "cells": cells}
                )
    return records


def _parse_date(text: str) -> date | None:
    match = re.fullmatch("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def _get_matching_labels(row: dict) -> list[str]:
    year = "integer" if re.fullmatch("-?[0-9]+", row["grad_year"]) else row["grad_year"]
    notes = row["notes"]
    label_conditions = {
        "Alumni": year == "ALUM",
        "Staff": year == "N/A" and "Staff" in notes,
        "Faculty/PhD": year in ("integer", "N/A")
        and ("PhD" in notes or "Faculty" in notes),
        "Student": year in ("integer", "Unknown") and "PhD" not in notes,
    }
    return [label for label, applies in label_conditions.items() if applies]
