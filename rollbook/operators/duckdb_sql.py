"""DuckDB SQL equivalents of the operators, used as fragments by the queries' `duckdb_sql` modules.

The SQL is a simple reference implementation of each query for the default policy and run date, over
views named after the input tables. It shares no logic with the Spark code, and the tests compare
the two.
"""

RUN_DATE = "DATE '2025-12-02'"
NAME = "first_name, last_name"
PERSON = f"{NAME}, email"
IDENTITY = f"{PERSON}, label"
LOOKUP_CELLS = "grad_year, notes, in_backend, has_duplicate, has_licenses"
ASSESS_CELLS = "followup_due, email_text, actions"
WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
ALUMNI_ADDRESS = r"regexp_full_match(email, '[A-Za-z]+\.[A-Za-z]+\.w[A-Za-z][0-9]{2}@[A-Za-z]*\.*example\.edu')"
MAILBOX_NAME = "regexp_extract(email, '(?s)^(.+?)@', 1)"


def each(template: str, columns: str, separator: str = ", ") -> str:
    """Substitute each comma-separated column for `{0}` in `template` and join the results."""
    return separator.join(template.format(column) for column in columns.split(", "))


def columns_equal(left: str, right: str, columns: str) -> str:
    return each(f"{left}.{{0}} = {right}.{{0}}", columns, " AND ")


def filled(table: str, columns: str) -> str:
    coalesced_columns = each("coalesce({0}, '') AS {0}", columns)
    return f"(SELECT DISTINCT * REPLACE ({coalesced_columns}) FROM {table})"


def parse_iso_date(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        AND {column} NOT LIKE '0000%' THEN try_strptime({column}, '%Y-%m-%d')::DATE END"""


_SHEET_TEXT_COLUMNS = (
    f"{IDENTITY}, batch_id, warnings, email_local, {LOOKUP_CELLS}, {ASSESS_CELLS}"
)

LEDGER = filled("ledger", f"{_SHEET_TEXT_COLUMNS}, department")
REVIEWED = filled("reviewed", f"{_SHEET_TEXT_COLUMNS}, department")
SHEET = filled("ledger_sheet", _SHEET_TEXT_COLUMNS)
EDITS = "(SELECT DISTINCT * FROM review_edits)"

SIGNUPS = rf"""(
    SELECT *, regexp_extract(file_name, '(?s)_(.*)\.', 1) AS batch_id, {MAILBOX_NAME} AS email_local
    FROM {filled("signups", f"{IDENTITY}, department")})"""

LATEST_LOOKUPS = f"""(
    FROM {filled("lookups", f"{PERSON}, {LOOKUP_CELLS}")}
    QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY {PERSON}))"""

ADMITTED = f"""(
    FROM (FROM {SIGNUPS} WHERE batch_id <> ''
          QUALIFY signup_id = max(signup_id) OVER (PARTITION BY {IDENTITY})) s
    ANTI JOIN {LEDGER} l USING ({IDENTITY}))"""

LEGACY_ADMITTED = f"""(
    FROM (SELECT * REPLACE (first_value(batch_id) OVER (ORDER BY signup_id) AS batch_id)
          FROM {SIGNUPS}
          QUALIFY signup_id = min(signup_id)
              OVER (PARTITION BY {IDENTITY}, department, registered_at)) s
    ANTI JOIN {LEDGER} l ON {columns_equal("s", "l", f"{IDENTITY}, department, batch_id")}
        AND s.registered_at IS NOT DISTINCT FROM l.registered_at
    WHERE batch_id <> '')"""


def flagged(admitted: str) -> str:
    """Return SQL for the admitted sign-ups with one boolean column per warning."""
    return f"""(
    SELECT *,
        {ALUMNI_ADDRESS} AS alumni_email,
        count(*) OVER (PARTITION BY {NAME}) > 1 AS repeated_name,
        EXISTS (FROM {LEDGER} l WHERE {columns_equal("a", "l", NAME)}) AS known_name,
        email_local <> '' AND count(*) OVER (PARTITION BY email_local) > 1 AS repeated_email,
        email_local <> '' AND email_local IN (SELECT email_local FROM {LEDGER}) AS known_email
    FROM {admitted} a)"""


def warning_text(legacy: bool = False) -> str:
    name = "''" if legacy else "first_name || ' ' || last_name || ', '"
    mailbox = "''" if legacy else "email_local || ', '"
    return f"""concat(
        if(alumni_email, 'ALUMNI_EMAIL; ', ''),
        if(repeated_name, 'REPEATED_NAME(' || {name} || batch_id || '); ', ''),
        if(known_name, 'KNOWN_NAME(' || {name} || batch_id || '); ', ''),
        if(repeated_email, 'REPEATED_EMAIL(' || {mailbox} || batch_id || '); ', ''),
        if(known_email, 'KNOWN_EMAIL(' || {mailbox} || batch_id || '); ', ''))"""


def after_intake(legacy: bool = False) -> str:
    """Return SQL for the full ledger after an intake run."""
    empty_columns = each("'' AS {0}", f"{LOOKUP_CELLS}, {ASSESS_CELLS}")
    return f"""(
    FROM {LEDGER}
    UNION ALL BY NAME
    SELECT
        (SELECT coalesce(max(row_id), 0) FROM ledger)
            + row_number() OVER (ORDER BY last_name, first_name, email, signup_id) AS row_id,
        {IDENTITY}, department, batch_id, email_local, {warning_text(legacy)} AS warnings,
        {"NULL::DATE" if legacy else RUN_DATE} AS processed, {empty_columns}
    FROM {flagged(LEGACY_ADMITTED if legacy else ADMITTED)})"""


def after_lookups(ledger: str) -> str:
    return f"""(
    SELECT l.* REPLACE ({each("coalesce(k.{0}, l.{0}) AS {0}", LOOKUP_CELLS)})
    FROM {ledger} l
    LEFT JOIN (SELECT *, true AS for_new FROM {LATEST_LOOKUPS}) k
        ON {columns_equal("l", "k", PERSON)} AND (l.batch_id <> '') = k.for_new
    WHERE k.removed IS NOT TRUE)"""


def corrected(label: str, lenient: bool = False) -> str:
    is_year = "regexp_full_match(grad_year, '-?[0-9]+')"
    patterns = (
        ("[Ss]taff", "[Ff]aculty", r"PhD|Ph\.D\.")
        if lenient
        else ("Staff", "Faculty", "PhD")
    )
    is_staff, is_faculty, is_phd = (
        f"regexp_matches(notes, '{pattern}')" for pattern in patterns
    )
    academic_label = "'Researcher'" if lenient else "'Faculty/PhD'"
    return f"""CASE
        WHEN grad_year = 'ALUM' AND {label} <> 'Alumni' THEN 'Alumni'
        WHEN grad_year = 'N/A' AND {is_staff} AND {label} <> 'Staff' THEN 'Staff'
        WHEN ({is_year} OR grad_year = 'N/A') AND ({is_phd} OR {is_faculty}) AND {label} <> {academic_label}
            THEN {academic_label}
        WHEN ({is_year} OR grad_year = 'Unknown') AND NOT {is_phd} AND {label} <> 'Student' THEN 'Student'
        ELSE {label} END"""


_ACCOUNT_CODES = """CASE
    WHEN has_duplicate = 'No' AND in_backend = 'No' THEN ['CREATE_ACCOUNT']
    WHEN has_duplicate = 'No' AND has_licenses = 'No' THEN ['ASSIGN_LICENSES']
    WHEN has_duplicate = 'Yes' AND has_licenses = 'No' THEN ['PICK_ACCOUNT', 'ASSIGN_IF_KEPT']
    WHEN has_duplicate = 'Yes' THEN ['PICK_ACCOUNT']
    ELSE [] END"""

_ACCOUNT_COUNT = rf"""TRY_CAST(
    regexp_extract(trim(in_backend, {WHITE_SPACE}), '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE)"""

_LEGACY_ACCOUNT_CODES = f"""CASE
    WHEN in_backend = 'No' OR {_ACCOUNT_COUNT} <= 0 THEN ['CREATE_ACCOUNT']
    ELSE if({_ACCOUNT_COUNT} > 1, ['PICK_ACCOUNT'], [])
        || if(has_licenses = 'No', ['ASSIGN_LICENSES'], []) END"""


def after_rules(ledger: str, legacy: bool = False, lenient: bool = False) -> str:
    """Return SQL that applies the rules to a ledger.

    The result includes `reached`, `old_label`, `codes`, `draft_code` and `logged`.
    """
    return f"""(
    WITH reach AS (
        SELECT *, label AS old_label,
            coalesce({parse_iso_date("followup_due")} <= {RUN_DATE}, false) AS due,
            batch_id <> '' AND (due OR followup_due = '') AS reached
        FROM {ledger}),
    relabelled AS (
        SELECT * REPLACE (if(reached, {corrected("label", lenient)}, label) AS label) FROM reach),
    coded AS (
        SELECT *,
            if(due, ['SEND_FOLLOWUP'], [])
            || if(label <> old_label, ['CHANGE_TO_'
                || if(label IN ('Faculty/PhD', 'Researcher'), 'FACULTY', upper(label))], [])
            || CASE WHEN NOT reached THEN []
                WHEN label = 'Alumni' THEN if(has_licenses = 'Yes', ['UNASSIGN_LICENSES'], [])
                ELSE {_LEGACY_ACCOUNT_CODES if legacy else _ACCOUNT_CODES} END AS codes
        FROM relabelled),
    drafted AS (
        SELECT *, if(codes = [], '', array_to_string(codes, '; ') || '; ') AS logged,
            CASE WHEN 'PICK_ACCOUNT' IN codes THEN 'WHICH_ACCOUNT'
                WHEN 'CREATE_ACCOUNT' IN codes THEN 'READY'
                WHEN due THEN 'REMINDER' END AS draft_code
        FROM coded)
    SELECT * REPLACE (
        actions || logged AS actions,
        CASE WHEN 'PICK_ACCOUNT' IN codes THEN '2025-12-09' WHEN due THEN ''
            ELSE followup_due END AS followup_due,
        CASE WHEN draft_code = 'WHICH_ACCOUNT' THEN 'WHICH_ACCOUNT(' || email || ')'
            ELSE coalesce(draft_code, email_text) END AS email_text)
    FROM drafted)"""


def after_assessment(ledger: str) -> str:
    return f"""(
    SELECT * REPLACE ('' AS batch_id, coalesce(number, coalesce(max(number) OVER (), 0)
        + row_number() OVER (PARTITION BY number IS NULL
            ORDER BY processed NULLS LAST, actions, last_name, first_name, email, row_id))
        AS number)
    FROM {after_rules(ledger)})"""


def after_legacy_assessment(ledger: str) -> str:
    return f"""(
    SELECT * REPLACE ('' AS batch_id),
        row_number() OVER (ORDER BY actions, row_id) AS sheet_position
    FROM {after_rules(ledger, legacy=True)})"""


def tables_differ(left: str, right: str) -> str:
    return f"(EXISTS (FROM {left} EXCEPT FROM {right}) OR EXISTS (FROM {right} EXCEPT FROM {left}))"
