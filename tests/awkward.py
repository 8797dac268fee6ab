"""Small input tables in which nearly every value is an edge case and most keys collide.

All names, addresses and malformed strings are synthetic test data.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from rollbook.schema import FEED_HEADERS, IDENTITY_KEY, LOOKUP_COLUMNS
from tests.support import SCHEMAS, make_arrow_table

PASTED_TEXT = "pasted text " * 9
BOM = "\N{BYTE ORDER MARK}"
DESK_EMAIL = "desk@lib.example.edu"

COLUMN_VALUES = {
    "first_name": [
        *("Ada", "Ada", "ada", " Ada\t", "Adda", "Aa", "A", "Bo", "NA", "", None),
        *(
            "Zo\xeb",
            "Zoe\N{COMBINING DIAERESIS}",
            "ZO\xcb",
            "ΟΔΟΣ",
            "οδος",
            "İz",
            "𠮷",
            "Ｚ",
        ),
    ],
    "last_name": [
        *(
            "Byrne",
            "Byrne",
            "Byrn",
            "Bryne",
            "Chen",
            "Chan",
            "Chenn",
            'O"Neil, Jr.',
            "",
            None,
        ),
        *(
            "𠮷田",
            "吉田",
            "line\nbreak",
            "back\\slash",
            PASTED_TEXT,
            PASTED_TEXT + "x",
            "{email}",
        ),
    ],
    "email": [
        *[DESK_EMAIL] * 8,
        *(
            "ab@example.edu",
            "ab@mail.example.org",
            "AB@EXAMPLE.EDU ",
            "ab+x@example.edu",
        ),
        *(
            "a@b@c",
            "@a@b",
            "@a",
            "@@",
            "nomail",
            "a\nb@c",
            "é@É.example",
            "$1%s@x",
            "",
            None,
        ),
        *("a.b.wg19@biz.example.edu", "a.b.Wg19@example.edu", "a.b.wg19@example.edu\n"),
        *(
            "a.b.wg19@notexample.edu",
            "a.b.wg19@x.y.example.edu",
            "a.b.wg19@examplexedu",
        ),
    ],
    "label": [
        "Student",
        "Student",
        "Staff",
        "Faculty/PhD",
        "Alumni",
        "student ",
        "",
        None,
    ],
    "department": [
        "Finance",
        "Finance",
        "Risk, Policy",
        "N/A",
        "\0",
        BOM,
        "#",
        '""',
        "",
        None,
    ],
    "batch_id": ["20251201", "20251201", " ", "", "", None],
    "warnings": [
        "ALUMNI_EMAIL; ",
        "KNOWN_NAME(A_B x, 1); KNOWN_EMAIL(_X_, 1); ",
        "OK",
        "",
        None,
    ],
    "processed": [
        *[date(2024, 1, 31), date(2025, 11, 17), date(2025, 11, 18), None] * 2,
        *(date.min, date(1582, 10, 10), date.max),
    ],
    "grad_year": [
        *("2027", "2027", "-1", "9" * 30, "2027\n", "2027.0", "２０２７"),
        *("ALUM", "ALUM", "alum", "N/A", "N/A", "Unknown", "", None),
    ],
    "notes": [
        "Staffing",
        "Staff, PhD",
        "PhD",
        "Faculty",
        'a "b"\r\nc\rd\\',
        "\tx ",
        "",
        None,
    ],
    "in_backend": [
        *("Yes", "No", "No", "no", "0", "-0.5", "+0.0", "1", "1.0", "1.01", "02", "10"),
        *("\t2\n", "2+", "1e3", ".5", "", None),
    ],
    "has_duplicate": ["Yes", "No", "No", "Yes ", "", None],
    "has_licenses": ["Yes", "No", "Yes", "No", "Y", "", None],
    "followup_due": [
        *[""] * 8,
        *(None, " ", "2025-12-02", "2025-12-2", "2025-1-1", "2025-12-03", "2025-12-9"),
        *(
            "2025-02-30",
            "2025-12-02\n",
            "2025",
            "12025-1-1",
            "0000-01-01",
            "12/02/2025",
        ),
    ],
    "email_text": ["READY", "typed\ntext", "", None],
    "actions": [
        *(
            "",
            None,
            "CHANGE_TO_STAFF; ",
            "UNASSIGN_LICENSES; ",
            "PICK_ACCOUNT; PICK_ACCOUNT; ",
        ),
        *("xCREATE_ACCOUNTx", "_ASSIGN_LICENSES A_", "𠮷", "Ｚ"),
    ],
    "removed": [True, *[False] * 5, None],
    "reviewer": ["kim", "lee", "", None],
    "file_name": [
        *(
            "a_20251201.csv",
            "a_20251201.csv",
            "a_20251120_resend.csv",
            "b_20251202.v2.csv",
        ),
        *(
            "_20251121.csv",
            "c_20250230.csv",
            "d_20240101.csv",
            "e_20251125",
            "a_.csv",
            "a.b_csv",
        ),
    ],
}
SHEET_NUMBERS = [
    *("7", "007", " +7.00\t", "-3", "7.", "7.5", "B-7", "1e2", " \t", "", None),
    *(str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 30 + "8"),
]
TEMPLATES = {
    "READY": "Hello {first_name} {last_name}: $0, 100% {unknown} {{email}} {notes}\n{email}",
    "PICK_ACCOUNT": "{followup_due}{label}\\1",
    "CREATE_ACCOUNT": "",
    "ASSIGN_LICENSES": "email",
    "reminder": "never used",
}


def make_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_values(*columns: str) -> dict:
        return {column: rng.choice(COLUMN_VALUES[column]) for column in columns}

    def sample_timestamp(start: datetime, steps: int) -> datetime:
        return start + timedelta(
            minutes=30 * rng.randrange(steps), microseconds=rng.randrange(2)
        )

    people = [sample_values(*IDENTITY_KEY) for _ in range(110)]
    people += [people[0]] * 30 + [
        {**person, **sample_values("label")} for person in people[:20]
    ]

    def make_form_fields() -> dict:
        # The first range spans New York's spring-forward DST gap.
        timestamps = [
            sample_timestamp(datetime(2025, 3, 9), 30),
            sample_timestamp(datetime(2025, 11, 28, 7), 4),
            None,
        ]
        timestamps = [*timestamps * 4, datetime.min, datetime.max]
        return {
            **rng.choice(people),
            **sample_values("department"),
            "registered_at": rng.choice(timestamps),
        }

    def make_ledger_row(row_id: int) -> dict:
        row = {**sample_values(*COLUMN_VALUES), **make_form_fields(), "row_id": row_id}
        email_local_choices = [(row["email"] or "").split("@")[0]] * 4 + [
            "stale",
            "",
            None,
        ]
        number = rng.choice([None, rng.randrange(-3, 90)])
        return {**row, "email_local": rng.choice(email_local_choices), "number": number}

    received_times = [
        datetime(2025, 11, 20, 23, 59),
        datetime(2025, 12, 1, 8),
        datetime(2025, 12, 2),
    ]
    signups = [
        {
            "signup_id": i,
            "received_at": rng.choice(received_times),
            **sample_values("file_name"),
            **make_form_fields(),
        }
        for i in (*rng.sample(range(-50, 500), 260), 2**63 - 2, 2**63 - 1)
    ]
    signups.append({**signups[0], "signup_id": -(2**63), "file_name": "a_20251201.csv"})
    ledger = [make_ledger_row(i) for i in rng.sample(range(-20, 200), 90)]
    reviewed = [
        {**row, **sample_values(rng.choice(list(COLUMN_VALUES)))} for row in ledger[10:]
    ]
    reviewed += [make_ledger_row(i) for i in (*range(300, 500), -(2**63), 2**63 - 1)]
    reviewed[-1]["number"] = 2**62
    target_row_ids = [
        *(row["row_id"] for row in ledger),
        *[ledger[0]["row_id"]] * 40,
        None,
        None,
        999,
    ]
    edits = [
        {
            **sample_values("reviewer", "removed", *LOOKUP_COLUMNS),
            "edit_id": i,
            "row_id": rng.choice(target_row_ids),
            "edited_at": sample_timestamp(datetime(2025, 11, 28, 7), 5),
        }
        for i in rng.sample(range(400), 140)
    ]
    sheet = [
        {
            **make_ledger_row(0),
            "sheet_row": i,
            "number": rng.choice(SHEET_NUMBERS),
            "processed": rng.choice(COLUMN_VALUES["followup_due"]),
        }
        for i in range(2, 80)
    ]
    tables = {
        "signups": signups + rng.choices(signups, k=30) + signups[:1] * 20,
        "ledger": ledger,
        "reviewed": reviewed,
        "review_edits": edits + rng.choices(edits, k=20),
        "lookups": [
            {
                "lookup_id": i,
                **rng.choice(people),
                **sample_values("removed", *LOOKUP_COLUMNS),
            }
            for i in rng.sample(range(400), 150)
        ],
        "feed_files": [
            _make_feed_file(rng, i, people) for i in rng.sample(range(-5, 90), 50)
        ],
        "ledger_sheet": [*sheet, {"sheet_row": 99}],
        "message_templates": [
            {"code": code, "wording": text} for code, text in TEMPLATES.items()
        ],
    }
    arrived_file_ids = [file["file_id"] for file in tables["feed_files"][3:]] + [999]
    arrivals = [
        {"file_id": file_id, "arrived_at": rng.choice(received_times)}
        for file_id in arrived_file_ids
    ]
    for arrival in arrivals[::2]:
        arrival["arrived_at"] += timedelta(microseconds=rng.randrange(3))
    return tables | {"feed_arrivals": arrivals}


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to `folder` as Parquet. Those missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _make_feed_file(rng: random.Random, file_id: int, people: list[dict]) -> dict:
    extra_headers = [
        "DEPARTMENT",
        "CAMPUS",
        "Campus",
        "NUMBER",
        "REGISTERED AT",
        'WHY, "IF"\nANY',
        "",
    ]
    header = rng.sample(list(FEED_HEADERS), rng.choice([3, 4, 4, 4, 4])) + rng.sample(
        extra_headers, 2
    )
    records = [header] if rng.random() < 0.6 else [[*FEED_HEADERS, "DEPARTMENT"]]
    for person in rng.choices(people, k=rng.randrange(9)):
        fields = [
            person.get(FEED_HEADERS.get(h), rng.choice(COLUMN_VALUES["notes"]))
            for h in records[0]
        ]
        records.append(
            rng.choice([*[fields] * 6, fields[:2], [*fields, ""], [""], [" "], []])
        )
    buffer = io.StringIO()
    for fields in records:
        line = io.StringIO()
        csv.writer(
            line, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        buffer.write(line.getvalue().removesuffix("\r\n") + rng.choice(["\n", "\r\n"]))
    csv_text = buffer.getvalue()
    variants = [
        *[csv_text] * 6,
        BOM + csv_text,
        f"{BOM}\r\n\n{csv_text}",
        csv_text.rstrip("\r\n"),
        BOM,
        "",
        None,
    ]
    file_name = rng.choice([*COLUMN_VALUES["file_name"], "x [1]*_20251202 (1).csv"])
    return {
        "file_id": file_id,
        "file_path": f"../drop_zone.{rng.randrange(9)}/{file_name}",
        "csv_text": rng.choice(variants),
    }
