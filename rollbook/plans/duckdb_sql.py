"""DuckDB SQL equivalents of the batch job queries. See `rollbook.operators.duckdb_sql`."""

from rollbook.operators.duckdb_sql import (
    ASSESS_CELLS,
    EDITS,
    IDENTITY,
    LEDGER,
    LOOKUP_CELLS,
    PERSON,
    REVIEWED,
    RUN_DATE,
    SHEET,
    WHITE_SPACE,
    after_assessment,
    after_intake,
    after_legacy_assessment,
    after_lookups,
    after_rules,
    tables_differ,
    each,
    parse_iso_date,
    columns_equal,
)

_INTAKE_COLUMNS = "batch_id, warnings, processed, email_local"
_CYCLE_COLUMNS = (
    f"row_id, number, {IDENTITY}, batch_id, warnings, processed, {ASSESS_CELLS}"
)

_RENDERED_TEMPLATE = rf"""array_to_string(list_transform(
    regexp_extract_all(wording, '(?s)\{{[a-z_]+\}}|.'),
    lambda piece: CASE piece {each("WHEN '{{{0}}}' THEN {0}", f"{IDENTITY}, followup_due", " ")}
        ELSE piece END), '')"""

DAILY_INTAKE = f"""
SELECT row_id, number, {IDENTITY}, department, {_INTAKE_COLUMNS} FROM {after_intake()}"""

LEGACY_INTAKE = f"""
SELECT row_id, {IDENTITY}, department, {_INTAKE_COLUMNS} FROM {after_intake(legacy=True)}"""

APPLY_REVIEW = f"""
SELECT row_id, number, email, batch_id, {each("coalesce(e.{0}, l.{0}) AS {0}", LOOKUP_CELLS)},
    e.edit_id IS NOT NULL AS edited
FROM {LEDGER} l
LEFT JOIN (FROM {EDITS} QUALIFY count(*) OVER (PARTITION BY row_id) = 1) e USING (row_id)
WHERE e.removed IS NOT TRUE"""

QUARANTINED_EDITS = f"""
SELECT edit_id, row_id, reviewer, edited_at, CASE
    WHEN row_id IS NULL THEN 'no_row_id'
    WHEN row_id NOT IN (SELECT row_id FROM ledger) THEN 'unknown_row'
    WHEN count(*) OVER (PARTITION BY row_id) > 1 THEN 'conflict' END AS reason
FROM {EDITS}
QUALIFY reason IS NOT NULL"""

EXPORT_REVIEW = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) AS sheet_position, number, {IDENTITY},
    department, {_INTAKE_COLUMNS}, {LOOKUP_CELLS}, {ASSESS_CELLS}
FROM {LEDGER}"""

ASSESS_LEDGER = f"""
SELECT row_id, number, label, batch_id, {ASSESS_CELLS}
FROM {after_assessment(REVIEWED)}
WHERE {tables_differ(LEDGER, REVIEWED)}"""

LEGACY_ASSESS = f"""
SELECT row_id, sheet_position, number, label, batch_id, {ASSESS_CELLS}
FROM {after_legacy_assessment(REVIEWED)}"""

DUE_FOLLOWUPS = f"""
SELECT row_id, email, due_date, ({RUN_DATE} - due_date)::INTEGER AS days_overdue,
    '' AS followup_due, 'REMINDER' AS email_text, actions || 'SEND_FOLLOWUP; ' AS actions
FROM (SELECT *, {parse_iso_date("followup_due")} AS due_date FROM {LEDGER})
WHERE due_date <= {RUN_DATE}"""

DAILY_CYCLE = f"""
WITH taken_in AS MATERIALIZED {after_intake()},
    looked_up AS MATERIALIZED {after_lookups("taken_in")}
SELECT {_CYCLE_COLUMNS} FROM {after_assessment("looked_up")} WHERE {tables_differ("taken_in", "looked_up")}
UNION ALL
SELECT {_CYCLE_COLUMNS} FROM looked_up WHERE NOT {tables_differ("taken_in", "looked_up")}"""

LEGACY_CYCLE = f"""
SELECT {_CYCLE_COLUMNS}, sheet_position
FROM {after_legacy_assessment(after_lookups(after_intake(legacy=True)))}"""

IMPORT_LEDGER = rf"""
WITH cells AS (
    SELECT *, trim(coalesce(number, ''), {WHITE_SPACE}) AS cell,
        if(regexp_full_match(cell, '[+-]?[0-9]+(\.0+)?'),
            TRY_CAST(split_part(cell, '.', 1) AS BIGINT), NULL) AS value
    FROM {SHEET})
SELECT sheet_row AS row_id, value AS number, {IDENTITY}, batch_id, warnings,
    {parse_iso_date("processed")} AS processed, email_local, {LOOKUP_CELLS}, {ASSESS_CELLS}
FROM cells
WHERE cell = '' OR value IS NOT NULL"""

MERGE_LEDGERS = f"""
WITH theirs AS (
    FROM {SHEET} WHERE concat({IDENTITY}) <> ''
    QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY {IDENTITY}))
SELECT row_id, l.number, {IDENTITY},
    {each("if(l.{0} = '', coalesce(t.{0}, ''), l.{0}) AS {0}", LOOKUP_CELLS)},
    if({each("(l.{0} = '' AND t.{0} <> '')", LOOKUP_CELLS, " OR ")}, 'updated', 'unchanged')
        AS outcome
FROM {LEDGER} l LEFT JOIN theirs t USING ({IDENTITY})
UNION ALL
SELECT (SELECT coalesce(max(row_id), 0) FROM ledger) + row_number() OVER appended,
    (SELECT coalesce(max(number), 0) FROM ledger) + row_number() OVER appended,
    {IDENTITY}, {LOOKUP_CELLS}, 'inserted'
FROM theirs ANTI JOIN {LEDGER} l USING ({IDENTITY})
WINDOW appended AS (ORDER BY last_name, first_name, email, sheet_row)"""

COMPACT_LEDGER = f"""
SELECT row_id, number, {IDENTITY}, actions, count(*) OVER alike AS merged_rows,
    min(number) OVER alike AS first_number, min(processed) OVER alike AS first_processed
FROM {LEDGER}
WINDOW alike AS (PARTITION BY {IDENTITY})
QUALIFY row_id = max(row_id) OVER alike"""

LEDGER_VERSIONS = " UNION ALL ".join(
    f"""
    SELECT {number} AS version_no, count(*) AS row_count,
        count(*) FILTER (batch_id <> '') AS new_rows,
        count(*) FILTER (has_licenses = 'Yes') AS licensed_rows,
        max(number) AS max_number, {number} = 3 AS is_current
    FROM {table}"""
    for number, table in enumerate(["ledger", "reviewed", "ledger"], start=1)
)

ACTION_WORKLIST = f"""
SELECT row_id, task_no::INTEGER AS task_no, number, code,
    if(wording IS NULL, code, coalesce({_RENDERED_TEMPLATE}, '')) AS instruction
FROM (SELECT *, unnest(codes) AS code, generate_subscripts(codes, 1) AS task_no
      FROM {after_assessment(REVIEWED)})
LEFT JOIN message_templates USING (code)"""

EMAIL_OUTBOX = f"""
SELECT row_id, email AS recipient, draft_code,
    if(wording IS NULL, draft_code, coalesce({_RENDERED_TEMPLATE}, '')) AS body,
    count(*) OVER (PARTITION BY email) AS drafts_to_recipient
FROM {after_rules(REVIEWED)}
LEFT JOIN message_templates ON code = draft_code
WHERE draft_code IS NOT NULL"""

EXPORT_ASSESSED_SHEET = f"""
SELECT row_id, row_number() OVER (ORDER BY number, row_id) AS sheet_position, number, {IDENTITY},
    department, registered_at, {_INTAKE_COLUMNS}, {LOOKUP_CELLS}, {ASSESS_CELLS}
FROM {after_assessment(REVIEWED)}"""

_CONFLICTING_COLUMNS = each(
    "if(r.{0} <> l.{0} AND r.{0} <> e.{0}, ['{0}'], [])", LOOKUP_CELLS, " || "
)
_MERGED_CELL_TEMPLATE = (
    "if(same AND NOT gone AND r.{0} = l.{0}, coalesce(e.{0}, r.{0}), r.{0}) AS {0}"
)

MERGE_STALE_EDITS = f"""
WITH judged AS (
    SELECT row_id, r.number, r.email, e.edit_id, e.removed IS TRUE AS gone,
        e.edit_id IS NOT NULL AND {columns_equal("l", "r", PERSON)} AS same,
        CASE WHEN same IS NOT TRUE THEN []
            WHEN gone THEN if({columns_equal("l", "r", LOOKUP_CELLS)}, [], ['removed'])
            ELSE {_CONFLICTING_COLUMNS} END AS conflicts,
        {each(_MERGED_CELL_TEMPLATE, LOOKUP_CELLS)}
    FROM {REVIEWED} r
    LEFT JOIN {LEDGER} l USING (row_id)
    LEFT JOIN (FROM {EDITS} SEMI JOIN ledger USING (row_id)
               QUALIFY count(*) OVER (PARTITION BY row_id) = 1) e USING (row_id))
SELECT row_id, number, email, {LOOKUP_CELLS},
    CASE WHEN edit_id IS NULL THEN 'untouched' WHEN NOT same THEN 'person_changed'
        WHEN conflicts <> [] THEN 'conflict' ELSE 'applied' END AS outcome,
    conflicts
FROM judged
WHERE NOT (gone AND outcome = 'applied')"""
